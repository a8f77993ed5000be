"""Queries whose result is a written CSV output, read back as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.operators.segments import closed_vehicle_hours
from laneflow.operators.speeders import speeder_report
from laneflow.plans.jobs import write_segment_outputs
from laneflow.plans.queries import END_SEGMENT, SEGMENT, SPEED, START_SEGMENT, WINDOW_SECONDS
from laneflow.sources.csv import read_csv_lines, write_csv
from laneflow.sources.storage import fresh_path, stored
from laneflow.sources.tables import position_reports


def speeder_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The speeder report written as headerless CSV, read back as ``line``."""
    out = fresh_path(spark, "speeder-report-csv")
    report = speeder_report(position_reports(spark, folder), SPEED, WINDOW_SECONDS,
                            START_SEGMENT, END_SEGMENT)
    write_csv(report, out)
    return read_csv_lines(spark, out)


def segment_outputs_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Both segment outputs written from one aggregate, read back tagged."""
    root = fresh_path(spark, "segment-outputs-csv")
    speeds_path, fastest_path = f"{root}/speeds", f"{root}/fastest"
    hours = stored(closed_vehicle_hours(position_reports(spark, folder), SEGMENT), "vehicle-hours")
    write_segment_outputs(hours, speeds_path, fastest_path)
    return (read_csv_lines(spark, speeds_path).select(F.lit("speeds").alias("output"), "line")
            .unionByName(read_csv_lines(spark, fastest_path)
                         .select(F.lit("fastest").alias("output"), "line")))
