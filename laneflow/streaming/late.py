"""How many exit-lane reports an hourly stream without lateness allowance drops, as its lines arrive.

Lines arrive in batches by arrival time.  A report is dropped when an earlier
batch brought one from after the end of its hour: by then the hour is closed.
Reports of the same batch never close an hour for each other.

Two streams share the work.  The first counts the reports of every batch by the
hour they belong to, in parallel and with a few rows per batch as its result.
The second reads those rows in the order of the batches and carries one number
from each to the next: the latest report time so far.  Both keep checkpoints,
so after a restart the count goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from laneflow.operators.filters import EXIT_LANE
from laneflow.sources.lines import EXIT_FIELDS, typed_lines

HOUR = 3600
BATCH_SECONDS = 300
#: Reports of one batch that belong to one hour: where the hour ends, their number and their latest time.
BATCH_HOURS_SCHEMA = "batch_start int, hour_end long, report_count long, latest int"
COUNTS_SCHEMA = "batch_start int, report_count long, dropped_count long"


def batch_hours(arrivals: DataFrame, buckets, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Exit-lane reports per arrival batch and hour, from lines with their time of arrival, ``arrived, value``.

    Lines whose time, expressway or lane cannot be parsed are ignored.
    """
    reports = typed_lines(arrivals, EXIT_FIELDS, keep=("arrived",)).where(F.col("ok") & (F.col("lane") == EXIT_LANE))
    hour_end = (F.floor(F.col("time") / HOUR) + 1) * HOUR
    arrived = reports.select(hour_end.alias("hour_end"), F.col("time").alias("reported"), F.col("arrived").alias("time"))
    return (buckets.prepare(arrived).groupBy(buckets.key(batch_seconds), "hour_end")
            .agg(F.count("*").alias("report_count"), F.max("reported").alias("latest"))
            .select(buckets.window_start(batch_seconds).alias("batch_start"), "hour_end", "report_count", "latest"))


def _count_dropped(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    latest = state.get[0] if state.exists else None
    found = []
    for batch_start, hours in pd.concat(parts).groupby("batch_start"):
        dropped = 0 if latest is None else hours.loc[hours["hour_end"] <= latest, "report_count"].sum()
        found.append((batch_start, hours["report_count"].sum(), dropped))
        reached = int(hours["latest"].max())
        latest = reached if latest is None else max(latest, reached)
    state.update((latest,))
    yield pd.DataFrame(found, columns=["batch_start", "report_count", "dropped_count"])


def dropped_per_batch(hours: DataFrame) -> DataFrame:
    """``batch_start, report_count, dropped_count`` from a stream of ``batch_hours`` in order of batches.

    There are a few rows per batch, however many lines it has, so one task can follow them all.
    """
    return (hours.withColumn("feed", F.lit(0)).groupBy("feed")
            .applyInPandasWithState(_count_dropped, COUNTS_SCHEMA, "latest long", "append", GroupStateTimeout.NoTimeout))
