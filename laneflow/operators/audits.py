"""Data-quality audits over position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneflow.functions.aggregates import first_by_time, unpack_lo
from laneflow.functions.time import BATCH

REPORT_COLUMNS = ["time", "vid", "spd", "xway", "lane", "dir", "seg", "pos"]


def repeated_reports(reports: DataFrame) -> DataFrame:
    """Rows that occur more than once, with their number of copies.

    Grouping treats a null ``pos`` as equal to a null ``pos``.  Copies are
    counted map-side first, so a heavily re-sent row costs one partial count
    per task.
    """
    return (reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def multi_xway_vehicle_hours(reports: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Vehicle-hours whose reports span at least two expressways.

    ``first_xway`` is the xway of the row with the smallest (time, xway), the
    expressway the per-vehicle segment averages credit.
    """
    per_xway = (reports.groupBy(BATCH.key(window_seconds), "vid", "xway")
                .agg(F.count(F.lit(1)).alias("_n"),
                     first_by_time("time", "xway").alias("_first")))
    per_hour = (per_xway.groupBy("w", "vid")
                .agg(F.count(F.lit(1)).alias("xway_count"),
                     F.min("_first").alias("_first"),
                     F.sum("_n").alias("report_count")))
    return (per_hour.where(F.col("xway_count") >= 2)
            .select(BATCH.window_start(window_seconds).alias("window_start"), "vid",
                    "xway_count", unpack_lo("_first").alias("first_xway"), "report_count"))
