"""Typed tables of a data folder, read with explicit schemas.

A data folder holds one parquet table per name, e.g.
``<folder>/position_reports.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_SCHEMA = ("time int, vid int, spd int, xway int, lane int, dir int, seg int, "
                 "pos int")
LINE_SCHEMA = "file_name string, line_no int, value string"
ARRIVAL_SCHEMA = "arrival_id bigint, arrived int, file_name string, line_no int, value string"
SPEED_CHECK_SCHEMA = ("check_id bigint, speed int, window_seconds int, start_segment int, "
                      "end_segment int")
SEGMENT_CHECK_SCHEMA = "check_id bigint, segment int"

SCHEMAS = {
    "position_reports": REPORT_SCHEMA,
    "report_lines": LINE_SCHEMA,
    "line_arrivals": ARRIVAL_SCHEMA,
    "speed_checks": SPEED_CHECK_SCHEMA,
    "segment_checks": SEGMENT_CHECK_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def position_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "position_reports")


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_lines")


def speed_checks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "speed_checks")


def segment_checks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "segment_checks")
