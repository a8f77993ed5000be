"""Tumbling event-time buckets for batch and streaming plans.

Every windowed operator is written once against a *bucket strategy*:

* :class:`BatchBuckets` numbers windows with plain integer arithmetic,
  ``w = floor(time / seconds)``.  Windows are half-open and aligned to time 0.
  No timestamp conversion is needed, and the window length may be a column
  (one per parameter set) rather than a literal.
* :class:`EventTimeBuckets` is the streaming counterpart: event time is the
  report time as a timestamp, a watermark with a lateness allowance is set
  after the operator's filter (so only surviving rows advance time), and
  windows are ``window(event_time, ...)`` so append mode can emit each window
  exactly once when it closes.  A second-stage aggregate regroups the first
  stage's window column, so a result stays in the window that produced it.

A watermark starts at the epoch, so an event before 1970 would count as late
in the first micro-batch.  Event time is therefore the report time shifted
by 2^31 seconds, which puts every 32-bit time after the epoch; windows keep
their alignment to time 0 through ``window()``'s start offset.

Operators keep the bucket in a column named ``w`` between stages and drop it
in their final projection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "w"
# Shift from report time to event time: every 32-bit time lands after 1970.
EVENT_TIME_SHIFT = 2147483648


def event_time(time: Column | str = "time") -> Column:
    """Report time (seconds, may be negative) as a timestamp after the epoch."""
    col = F.col(time) if isinstance(time, str) else time
    return F.timestamp_seconds(col.cast("long") + F.lit(EVENT_TIME_SHIFT))


def report_seconds(timestamp: Column) -> Column:
    """Inverse of :func:`event_time`: seconds of the report clock."""
    return (F.unix_seconds(timestamp) - F.lit(EVENT_TIME_SHIFT)).cast("int")


def _aligned_window(column: str, seconds: int) -> Column:
    # Windows of the shifted clock start at multiples of ``seconds`` on the
    # report clock.
    return F.window(column, f"{seconds} seconds",
                    startTime=f"{EVENT_TIME_SHIFT % seconds} seconds")


def _seconds(seconds: int | Column | str) -> Column:
    if isinstance(seconds, int):
        if seconds < 1:
            raise ValueError(f"window length must be at least 1 second, got {seconds}")
        return F.lit(seconds)
    return F.col(seconds) if isinstance(seconds, str) else seconds


class BatchBuckets:
    """Integer window numbers for bounded input."""

    streaming = False

    def prepare(self, df: DataFrame) -> DataFrame:
        return df

    def key(self, seconds: int | Column | str) -> Column:
        return F.floor(F.col("time") / _seconds(seconds)).alias(BUCKET)

    def rekey(self, seconds: int | Column | str) -> Column:
        return F.col(BUCKET)

    def window_start(self, seconds: int | Column | str) -> Column:
        return (F.col(BUCKET) * _seconds(seconds)).cast("int")


class EventTimeBuckets:
    """Event-time windows with a watermark, for Structured Streaming.

    ``lateness`` is the watermark delay, e.g. ``"0 seconds"`` for no
    allowance (reports for a closed window are dropped), or
    ``"10800 seconds"`` so that no report of a three-hour run is late.  ``end_marker`` (optional) is called with the filtered stream and
    returns a one-row stream to union in before the watermark; a bounded
    replay uses it to close every window at end of input.
    """

    streaming = True

    def __init__(self, lateness: str = "0 seconds",
                 end_marker: Callable[[DataFrame], DataFrame] | None = None):
        self.lateness = lateness
        self.end_marker = end_marker

    def prepare(self, df: DataFrame) -> DataFrame:
        if self.end_marker is not None:
            df = df.unionByName(self.end_marker(df))
        return df.withColumn("event_time", event_time("time")).withWatermark(
            "event_time", self.lateness)

    def key(self, seconds: int | Column | str) -> Column:
        if not isinstance(seconds, int):
            raise ValueError("streaming windows need a literal length in seconds")
        _seconds(seconds)
        return _aligned_window("event_time", seconds).alias(BUCKET)

    def rekey(self, seconds: int | Column | str) -> Column:
        if not isinstance(seconds, int):
            raise ValueError("streaming windows need a literal length in seconds")
        return _aligned_window(BUCKET, seconds).alias(BUCKET)

    def window_start(self, seconds: int | Column | str) -> Column:
        return report_seconds(F.col(f"{BUCKET}.start"))


BATCH = BatchBuckets()
