"""Hold streamed reports in a table until their hours close, then work on them as a table.

A windowed aggregate keeps its open windows in state stores, on each executor and
in the checkpoint.  With a lateness allowance of hours and a window for every
vehicle or position, that is more than the reports themselves.  Here only the
number of reports per open hour is state.  Three streams, each with its own
checkpoint:

1. The first appends the reports to a table.
2. The second counts them by hour and tells each hour once, when it closes.
3. The third joins the closed hours with a job over the table, so the results of
   an hour are written once, after it has closed.  The job may use all batch
   operators, and what doesn't fit in memory spills.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3600
HOURS_SCHEMA = "_hour int, _reports long"


def closed_hours(reports: DataFrame, buckets) -> DataFrame:
    """``_hour, _reports``: where each hour with reports starts, and their number."""
    return (buckets.prepare(reports.select("time")).groupBy(buckets.key(HOUR)).agg(F.count("*").alias("_reports"))
            .select(buckets.window_start(HOUR).alias("_hour"), "_reports"))


def of_closed_hours(hours: DataFrame, held: DataFrame, job: Callable[[DataFrame], DataFrame], time: str) -> DataFrame:
    """The rows of ``job(held)`` whose ``time`` is in one of the ``hours``, a stream of closed ones."""
    found = job(held)
    return found.join(F.broadcast(hours), hour_start(time) == F.col("_hour")).select(*found.columns)


def hour_start(time: str) -> Column:
    return (F.floor(F.col(time) / HOUR) * HOUR).cast("int")
