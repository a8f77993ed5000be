"""Event-time buckets whose window length varies per row.

``window()`` needs a literal length, but an all-checks job evaluates many
window lengths at once.  Here the bucket is the window's end as an event timestamp (shifted like
every event time, see ``laneflow.functions.time``), computed per row, and
that column itself carries the watermark.  A group closes once the watermark
passes its window end, so append mode still emits each window once.  The
largest window end seen is ahead of the largest event time by up to the longest
window, so the watermark is held back by that length besides the lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneflow.functions.time import BUCKET, event_time, report_seconds


class RowWindowBuckets:
    streaming = True

    def __init__(self, seconds_column: str, longest_seconds: int, lateness: str = "0 seconds",
                 end_marker: Callable[[DataFrame], DataFrame] | None = None):
        self.seconds_column = seconds_column
        self.lateness = f"{lateness} {longest_seconds} seconds"
        self.end_marker = end_marker

    def prepare(self, df: DataFrame) -> DataFrame:
        if self.end_marker is not None:
            df = df.unionByName(self.end_marker(df))
        length = F.col(self.seconds_column).cast("long")
        end = (F.floor(F.col("time") / length) + 1) * length
        return df.withColumn(BUCKET, event_time(end)).withWatermark(BUCKET, self.lateness)

    def key(self, seconds) -> Column:
        return F.col(BUCKET)

    def rekey(self, seconds) -> Column:
        return F.col(BUCKET)

    def window_start(self, seconds) -> Column:
        return (report_seconds(F.col(BUCKET)) - F.col(self.seconds_column)).cast("int")
