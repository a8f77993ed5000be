"""Hourly traffic statistics per expressway, direction and segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneflow.functions.aggregates import truncated_avg
from laneflow.functions.time import BATCH
from laneflow.operators.filters import EXIT_LANE

HOUR = 3600


def segment_traffic_stats(reports: DataFrame, buckets=BATCH, window_seconds: int = HOUR,
                          by: Sequence[str] = ()) -> DataFrame:
    """Per (xway, dir, seg, hour): reports, distinct vehicles, truncated mean.

    Distinct vehicles are counted in two chained aggregates, first per
    (group, vid) and then per group.  That plan works unchanged in streaming
    (where distinct aggregates are not allowed), and its first shuffle carries
    partial sums rather than raw reports, so a hot vehicle id such as the
    shared placeholder costs one row per task and group.
    """
    keys = [*by, "xway", "dir", "seg"]
    rows = buckets.prepare(reports.select(*keys, "time", "vid", "spd"))
    per_vehicle = (rows.groupBy(*keys, buckets.key(window_seconds), "vid")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("spd").alias("_total")))
    per_group = (per_vehicle.groupBy(*keys, buckets.rekey(window_seconds))
                 .agg(F.sum("_n").alias("report_count"),
                      F.count(F.lit(1)).alias("vehicle_count"),
                      F.sum("_total").alias("_total")))
    return per_group.select(*keys, buckets.window_start(window_seconds).alias("window_start"),
                            "report_count", "vehicle_count",
                            truncated_avg("_total", "report_count").alias("avg_spd"))


def xway_hour_summary(reports: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Per (xway, hour): reports, vehicles, exit reports, speed range and mean."""
    per_vehicle = (reports.groupBy("xway", BATCH.key(window_seconds), "vid")
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.count_if(F.col("lane") == EXIT_LANE).alias("_exits"),
                        F.min("spd").alias("_min"), F.max("spd").alias("_max"),
                        F.sum("spd").alias("_total")))
    per_hour = (per_vehicle.groupBy("xway", "w")
                .agg(F.sum("_n").alias("report_count"),
                     F.count(F.lit(1)).alias("vehicle_count"),
                     F.sum("_exits").alias("exit_reports"),
                     F.min("_min").alias("min_spd"), F.max("_max").alias("max_spd"),
                     F.sum("_total").alias("_total")))
    return per_hour.select("xway", BATCH.window_start(window_seconds).alias("window_start"),
                           "report_count", "vehicle_count", "exit_reports",
                           "min_spd", "max_spd",
                           truncated_avg("_total", "report_count").alias("avg_spd"))


def approx_vehicle_counts(reports: DataFrame, relative_error: float = 0.01,
                          window_seconds: int = HOUR) -> DataFrame:
    """Per (xway, hour): exact report count and a HyperLogLog++ estimate of
    distinct vehicles.  Sketches merge map-side, so state per group is a
    fixed-size register array however many reports arrive."""
    grouped = (reports.groupBy("xway", BATCH.key(window_seconds))
               .agg(F.count(F.lit(1)).alias("report_count"),
                    F.approx_count_distinct("vid", relative_error).alias("approx_vehicles")))
    return grouped.select("xway", BATCH.window_start(window_seconds).alias("window_start"),
                          "report_count", "approx_vehicles")


def approx_speed_quantiles(reports: DataFrame, accuracy: int = 10000,
                           window_seconds: int = HOUR) -> DataFrame:
    """Per (xway, hour): approximate median and 90th percentile speed.

    ``percentile_approx`` returns actual values of the group; its rank error
    is at most n / accuracy.
    """
    grouped = (reports.groupBy("xway", BATCH.key(window_seconds))
               .agg(F.percentile_approx("spd", [0.5, 0.9], accuracy).alias("_q")))
    return grouped.select("xway", BATCH.window_start(window_seconds).alias("window_start"),
                          F.col("_q")[0].cast("int").alias("p50_spd"),
                          F.col("_q")[1].cast("int").alias("p90_spd"))


def segment_slowdowns(reports: DataFrame, drop_mph: int = 20,
                      window_seconds: int = HOUR) -> DataFrame:
    """Segments whose truncated mean speed fell by at least ``drop_mph``
    from one window to the next, per expressway and direction.

    Compares each (xway, dir, seg) window with the window just before it;
    a segment without reports in the previous window has nothing to compare.
    The window function runs over one segment's windows at a time, a few
    rows per segment and day, on the already aggregated statistics.
    """
    stats = segment_traffic_stats(reports, BATCH, window_seconds)
    order = Window.partitionBy("xway", "dir", "seg").orderBy("window_start")
    prev_start = F.lag("window_start").over(order)
    prev_avg = F.lag("avg_spd").over(order)
    compared = stats.select("xway", "dir", "seg", "window_start", "avg_spd", "report_count",
                            prev_start.alias("_prev_start"), prev_avg.alias("prev_avg_spd"))
    return (compared
            .where((F.col("_prev_start") == F.col("window_start") - window_seconds)
                   & (F.col("prev_avg_spd") - F.col("avg_spd") >= drop_mph))
            .select("xway", "dir", "seg", "window_start", "prev_avg_spd", "avg_spd",
                    "report_count"))


def segment_speed_changes(reports: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Change of each vehicle's truncated mean speed on a segment from one window to the next.

    A window without reports in the one just before has nothing to compare.
    """
    means = (reports.groupBy("seg", "vid", BATCH.key(window_seconds))
             .agg(truncated_avg(F.sum("spd"), F.count(F.lit(1))).alias("avg_spd"))
             .select("seg", "vid", BATCH.window_start(window_seconds).alias("window_start"), "avg_spd"))
    line = Window.partitionBy("seg", "vid").orderBy("window_start")
    return (means.withColumn("_before", F.lag("window_start").over(line))
            .withColumn("previous_avg_spd", F.lag("avg_spd").over(line))
            .where(F.col("_before") == F.col("window_start") - window_seconds)
            .select("seg", "vid", "window_start", "previous_avg_spd", "avg_spd",
                    (F.col("avg_spd") - F.col("previous_avg_spd")).alias("change")))
