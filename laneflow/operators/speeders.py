"""Eastbound speeders: per-vehicle window averages and the speeder report.

Stage 1 groups eastbound reports on a stretch of segments by (window, vid,
xway) and takes the truncated mean speed; a vehicle on two expressways is
judged on each.  Stage 2 keeps averages strictly above the limit and lists
them per (window, xway).  The test is on the truncated mean, so speeds 60 and
61 (mean 60) do not exceed a limit of 60.

Parameters may be literals or column names; the column form lets one plan
evaluate many parameter sets at once (see ``laneflow.operators.checks``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneflow.functions.aggregates import id_list, only_when, truncated_avg
from laneflow.functions.time import BATCH, BUCKET
from laneflow.operators.filters import eastbound_range_reports


def _val(x: int | Column | str) -> Column:
    if isinstance(x, int):
        return F.lit(x)
    return F.col(x) if isinstance(x, str) else x


def vehicle_window_aggregates(active: Column | None = None) -> list[Column]:
    """``first_time`` and truncated ``avg_spd`` of a group, over ``active`` rows."""
    return [F.min(only_when(active, "time")).alias("first_time"),
            truncated_avg(F.sum(only_when(active, "spd")),
                          F.count(only_when(active, F.lit(1)))).alias("avg_spd")]


def vehicle_windows(reports: DataFrame, window_seconds, start_segment, end_segment,
                    buckets=BATCH, by: Sequence[str] = ()) -> DataFrame:
    """Stage 1: ``by, w, vid, xway, first_time, avg_spd`` per vehicle window."""
    rows = buckets.prepare(eastbound_range_reports(reports, start_segment, end_segment, by))
    return (rows.groupBy(*by, buckets.key(window_seconds), "vid", "xway")
            .agg(*vehicle_window_aggregates()))


def vehicle_xway_avg_speeds(reports: DataFrame, window_seconds, start_segment,
                            end_segment, buckets=BATCH, by: Sequence[str] = ()) -> DataFrame:
    """Stage 1 output: ``first_time, vid, avg_spd, xway``; no limit applied."""
    return vehicle_windows(reports, window_seconds, start_segment, end_segment,
                           buckets, by).select(*by, "first_time", "vid", "avg_spd", "xway")


def speeding_windows(reports: DataFrame, speed, window_seconds, start_segment,
                     end_segment, buckets=BATCH, by: Sequence[str] = ()) -> DataFrame:
    """Stage 1 rows whose truncated average is strictly above ``speed``."""
    return (vehicle_windows(reports, window_seconds, start_segment, end_segment, buckets, by)
            .where(F.col("avg_spd") > _val(speed)))


def speeding_vehicles(reports: DataFrame, speed, window_seconds, start_segment,
                      end_segment, buckets=BATCH, by: Sequence[str] = ()) -> DataFrame:
    """Speeding vehicle windows: ``first_time, vid, avg_spd, xway``."""
    return speeding_windows(reports, speed, window_seconds, start_segment, end_segment,
                            buckets, by).select(*by, "first_time", "vid", "avg_spd", "xway")


def speeder_report(reports: DataFrame, speed, window_seconds, start_segment,
                   end_segment, buckets=BATCH, by: Sequence[str] = ()) -> DataFrame:
    """Speeders per (window, xway): ``first_time, xway, vehicle_count, vids``.

    ``first_time`` is the smallest stage-1 first time, ``vids`` the speeders'
    ids as '[ a - b ]' in ascending numeric order.  The id list is bounded by
    the vehicles on one expressway in one window, which the output format
    requires in full.
    """
    stage1 = vehicle_windows(reports, window_seconds, start_segment, end_segment, buckets, by)
    return speeder_lists(stage1, speed, window_seconds, buckets, by)


def speeder_lists(stage1: DataFrame, speed, window_seconds, buckets=BATCH,
                  by: Sequence[str] = ()) -> DataFrame:
    """Stage 2 of the speeder report from stage-1 vehicle windows."""
    fast = stage1.where(F.col("avg_spd") > _val(speed))
    return (fast.groupBy(*by, buckets.rekey(window_seconds), "xway")
            .agg(F.min("first_time").alias("first_time"),
                 F.count(F.lit(1)).alias("vehicle_count"),
                 id_list("vid").alias("vids"))
            .select(*by, "first_time", "xway", "vehicle_count", "vids"))


def speeder_share(reports: DataFrame, speed, window_seconds, start_segment, end_segment,
                  buckets=BATCH, by: Sequence[str] = ()) -> DataFrame:
    """Per (window, xway) on the stretch: vehicles seen and vehicles speeding.

    Windows without speeders are kept with ``speeder_count`` 0.
    """
    stage1 = vehicle_windows(reports, window_seconds, start_segment, end_segment, buckets, by)
    return (stage1.groupBy(*by, buckets.rekey(window_seconds), "xway")
            .agg(F.min("first_time").alias("first_time"),
                 F.count(F.lit(1)).alias("vehicle_count"),
                 F.count_if(F.col("avg_spd") > _val(speed)).alias("speeder_count"))
            .select(*by, "first_time", "xway", "vehicle_count", "speeder_count"))


def speeder_frequency(reports: DataFrame, speed, window_seconds, start_segment,
                      end_segment, by: Sequence[str] = ()) -> DataFrame:
    """Per (vid, xway): windows in which the vehicle sped, its top average
    and its earliest speeding first time.  Batch only."""
    fast = speeding_windows(reports, speed, window_seconds, start_segment, end_segment,
                            BATCH, by)
    return (fast.groupBy(*by, "vid", "xway")
            .agg(F.count(F.lit(1)).alias("speeding_windows"),
                 F.max("avg_spd").alias("top_avg_spd"),
                 F.min("first_time").alias("first_time"))
            .select(*by, "vid", "xway", "speeding_windows", "top_avg_spd", "first_time"))


__all__ = ["BUCKET", "speeder_frequency", "speeder_lists", "speeder_report",
           "speeder_share", "speeding_vehicles", "speeding_windows",
           "vehicle_window_aggregates", "vehicle_windows", "vehicle_xway_avg_speeds"]
