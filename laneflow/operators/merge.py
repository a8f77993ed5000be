"""Keep an hourly exit-count table current as new report loads arrive.

Exit counts compose: the count of a (window, xway) over two loads is the sum
of the two counts and its first time the smaller of the two.  A merge
therefore unions the stored table with the new load's counts and
re-aggregates by (window_start, xway), which updates windows present in both
and inserts new ones, with no duplicate keys.  Parquet tables are immutable,
so each merge writes a new version of the table next to the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.operators.exits import exit_counts_with_start
from laneflow.operators.filters import EXIT_LANE

TABLE_COLUMNS = ["window_start", "first_time", "xway", "lane", "report_count"]


def merge_exit_counts(table: DataFrame, new_reports: DataFrame) -> DataFrame:
    """The exit-count table updated with the counts of ``new_reports``."""
    update = exit_counts_with_start(new_reports)
    merged = (table.select(*TABLE_COLUMNS).unionByName(update.select(*TABLE_COLUMNS))
              .groupBy("window_start", "xway")
              .agg(F.min("first_time").alias("first_time"),
                   F.sum("report_count").alias("report_count")))
    return merged.select("window_start", "first_time", "xway",
                         F.lit(EXIT_LANE).alias("lane"), "report_count")


def create_exit_count_table(reports: DataFrame, path: str) -> None:
    """Write the exit counts of a first load as a new table."""
    exit_counts_with_start(reports).select(*TABLE_COLUMNS).write.mode(
        "errorifexists").parquet(path)


def merge_into_exit_count_table(spark: SparkSession, table_path: str,
                                new_reports: DataFrame, new_table_path: str) -> DataFrame:
    """Merge a new load into the table at ``table_path``.

    Writes the merged table as a new version at ``new_table_path`` and
    returns it read back.
    """
    current = spark.read.parquet(table_path)
    merge_exit_counts(current, new_reports).write.mode("errorifexists").parquet(new_table_path)
    return spark.read.parquet(new_table_path)
