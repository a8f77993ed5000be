"""Per-vehicle hourly averages on a segment and the fastest vehicle.

Stage 1 groups reports by (hour, vid) only, not by expressway: a vehicle on
two expressways in one hour gets one blended truncated average, credited to
the expressway of its row with the smallest (time, xway).  Stage 2 regroups
those vehicle-hours by (hour, xway) and keeps the highest average, ties going
to the lowest vid.  Neither output carries a time column, so identical rows
from different hours are distinct results and must never be de-duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneflow.functions.aggregates import (
    fastest_of,
    first_by_time,
    only_when,
    truncated_avg,
    unpack_hi,
    unpack_lo,
    unpack_low_id,
)
from laneflow.functions.time import BATCH, BUCKET
from laneflow.operators.filters import segment_reports

HOUR = 3600


def vehicle_hour_aggregates(active: Column | None = None) -> list[Column]:
    """Buffers of the per-vehicle stage, over ``active`` rows; finish them
    with :func:`vehicle_hour_columns`."""
    return [first_by_time(only_when(active, "time"), only_when(active, "xway")).alias("_first"),
            F.sum(only_when(active, "spd")).alias("_total"),
            F.count(only_when(active, F.lit(1))).alias("_n")]


def vehicle_hour_columns(by: Sequence[str] = ()) -> list[Column | str]:
    """``by, w, vid, xway, avg_spd, first_time`` from the aggregate buffers."""
    return [*by, BUCKET, "vid", unpack_lo("_first").alias("xway"),
            truncated_avg("_total", "_n").alias("avg_spd"),
            unpack_hi("_first").alias("first_time")]


def vehicle_hours_of(rows: DataFrame, buckets=BATCH, by: Sequence[str] = (),
                     window_seconds: int = HOUR) -> DataFrame:
    """``by, w, vid, xway, avg_spd, first_time`` per (window, vid) of ``rows``.

    ``rows`` must already be filtered to what should be averaged.
    """
    rows = buckets.prepare(rows)
    grouped = (rows.groupBy(*by, buckets.key(window_seconds), "vid")
               .agg(*vehicle_hour_aggregates()))
    return grouped.select(*vehicle_hour_columns(by))


def vehicle_hours(reports: DataFrame, segment, buckets=BATCH,
                  by: Sequence[str] = ()) -> DataFrame:
    """The shared per-vehicle stage on one segment, window kept."""
    return vehicle_hours_of(segment_reports(reports, segment, by), buckets, by)


def segment_vehicle_hour_speeds(reports: DataFrame, segment, buckets=BATCH,
                                by: Sequence[str] = ()) -> DataFrame:
    """``vid, xway, avg_spd, first_time`` per (hour, vid) on the segment."""
    return vehicle_hours(reports, segment, buckets, by).select(
        *by, "vid", "xway", "avg_spd", "first_time")


def segment_avg_speeds(reports: DataFrame, segment, buckets=BATCH,
                       by: Sequence[str] = ()) -> DataFrame:
    """``vid, xway, avg_spd`` per (hour, vid) on the segment."""
    return vehicle_hours(reports, segment, buckets, by).select(*by, "vid", "xway", "avg_spd")


def fastest_per_xway(hours: DataFrame, buckets=BATCH, by: Sequence[str] = (),
                     window_seconds: int = HOUR) -> DataFrame:
    """Stage 2: ``by, w, vid, xway, avg_spd``, one row per (window, xway)."""
    grouped = (hours.groupBy(*by, buckets.rekey(window_seconds), "xway")
               .agg(fastest_of("avg_spd", "vid").alias("_best")))
    return grouped.select(*by, BUCKET, unpack_low_id("_best").alias("vid"), "xway",
                          unpack_hi("_best").alias("avg_spd"))


def segment_fastest(reports: DataFrame, segment, buckets=BATCH,
                    by: Sequence[str] = ()) -> DataFrame:
    """Fastest vehicle per (hour, xway) on the segment: ``vid, xway, avg_spd``."""
    hours = vehicle_hours(reports, segment, buckets, by)
    return fastest_per_xway(hours, buckets, by).select(*by, "vid", "xway", "avg_spd")


#: Closed vehicle-hours as a table; ``time`` is the start of the window.
CLOSED_HOURS_SCHEMA = "time int, vid int, xway int, avg_spd int"


def closed_vehicle_hours(reports: DataFrame, segment, buckets=BATCH) -> DataFrame:
    """``time, vid, xway, avg_spd`` of every vehicle-hour, so that later jobs can build on them."""
    return vehicle_hours(reports, segment, buckets).select(
        buckets.window_start(HOUR).alias("time"), "vid", "xway", "avg_spd")


def fastest_of_closed_hours(hours: DataFrame, buckets=BATCH) -> DataFrame:
    """Fastest vehicle per (hour, xway) from closed vehicle-hours: ``vid, xway, avg_spd``.

    A stream of closed hours is in order of time, so it needs no lateness allowance.
    """
    grouped = (buckets.prepare(hours).groupBy(buckets.key(HOUR), "xway")
               .agg(fastest_of("avg_spd", "vid").alias("_best")))
    return grouped.select(unpack_low_id("_best").alias("vid"), "xway", unpack_hi("_best").alias("avg_spd"))


def top_vehicles(hours: DataFrame, k: int, by: Sequence[str] = (),
                 window_seconds: int = HOUR) -> DataFrame:
    """The k fastest vehicle-hours per (window, xway), ranked 1..k.

    Ordered by average descending, then vid ascending, so ranks never repeat.
    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task ships at most k rows per group.  Batch only.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    order = Window.partitionBy(*by, BUCKET, "xway").orderBy(F.col("avg_spd").desc(),
                                                            F.col("vid").asc())
    ranked = hours.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*by, (F.col(BUCKET) * window_seconds).cast("int").alias("window_start"),
                         "xway", F.col("rank").cast("int").alias("rank"), "vid", "avg_spd")


def segment_top(reports: DataFrame, segment, k: int = 3,
                by: Sequence[str] = ()) -> DataFrame:
    """``window_start, xway, rank, vid, avg_spd`` for the k fastest per hour."""
    return top_vehicles(vehicle_hours(reports, segment, BATCH, by), k, by)


def all_segments_avg_speeds(reports: DataFrame, buckets=BATCH) -> DataFrame:
    """Per (seg, hour, vid) averages on every segment in one pass."""
    rows = reports.select("seg", "time", "vid", "spd", "xway")
    return vehicle_hours_of(rows, buckets, ["seg"]).select(
        "seg", "vid", "first_time", "xway", "avg_spd")


def all_segments_fastest(reports: DataFrame, buckets=BATCH) -> DataFrame:
    """Fastest vehicle per (seg, hour, xway) over all segments at once."""
    rows = reports.select("seg", "time", "vid", "spd", "xway")
    hours = vehicle_hours_of(rows, buckets, ["seg"])
    return fastest_per_xway(hours, buckets, ["seg"]).select(
        "seg", buckets.window_start(HOUR).alias("window_start"), "xway", "vid", "avg_spd")
