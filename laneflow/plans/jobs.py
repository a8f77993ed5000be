"""The three report jobs as command-line style runs: text in, CSV out.

Each job reads a headerless text file (or folder) of report lines once.  While
it aggregates them, it checks every field it reads on every line, before any
filter.  The aggregate is written aside, to the shared folder, and used only if
all lines passed; otherwise the job fails without any output.  When an output
path is given, the result is written there as headerless CSV; an existing
output is never overwritten.

Run from a shell, for example::

    python -m laneflow.plans.jobs exit-counts --input reports.csv --output out
    python -m laneflow.plans.jobs speeders --input reports.csv --speed 60 \\
        --time 1800 --startSegment 2 --endSegment 7 --output out
    python -m laneflow.plans.jobs segment --input reports.csv --segment 5 \\
        --output1 speeds --output2 fastest
    python -m laneflow.plans.jobs ingest --input raw/ --reports reports \\
        --quarantine quarantine
"""

from __future__ import annotations

import argparse
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from laneflow.operators.exits import exit_counts
from laneflow.operators.segments import closed_vehicle_hours, fastest_of_closed_hours
from laneflow.operators.speeders import speeder_report
from laneflow.session import build_session
from laneflow.sources.csv import write_csv
from laneflow.sources.lines import (
    EXIT_FIELDS,
    SEGMENT_FIELDS,
    SPEEDER_FIELDS,
    typed_lines,
    write_ingest,
)
from laneflow.sources.storage import require_new, stored
from laneflow.sources.text import read_text_lines


class UnparsableLine(ValueError):
    """A line has a field the job reads that is missing or not an integer."""


def require_int(name: str, value) -> int:
    """A job parameter as an int; a missing or non-numeric value fails."""
    if value is None:
        raise ValueError(f"missing parameter {name}")
    if isinstance(value, bool):
        raise ValueError(f"parameter {name} must be an integer, got {value!r}")
    if isinstance(value, int):
        return value
    if not re.fullmatch(r"[+-]?\d+", str(value)) or not -1 << 31 <= int(value) < 1 << 31:
        raise ValueError(f"parameter {name} must be an integer of 32 bits, got {value!r}")
    return int(value)


def checked_result(spark: SparkSession, input_path: str, fields: Sequence[int], job: str,
                   compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``compute`` over the typed fields of every line at ``input_path``, stored aside.

    The lines are checked in the same pass, and a bad one fails the job even
    when ``compute`` would drop it.
    """
    lines = Observation()
    parsed = typed_lines(spark.read.text(input_path), fields, keep_value=True).observe(
        lines, F.count_if(~F.col("ok")).alias("bad"), F.min(F.when(~F.col("ok"), F.col("value"))).alias("example"))
    result = stored(compute(parsed.drop("ok", "value")), "checked-result")
    if lines.get["bad"]:
        raise UnparsableLine(f"{job}: cannot parse line {lines.get['example']!r}")
    return result


def exit_count_job(spark: SparkSession, input_path: str,
                   output_path: str | None = None) -> DataFrame:
    """Hourly exit-lane counts; reads fields 0, 3 and 4."""
    require_new(spark, output_path)
    result = checked_result(spark, input_path, EXIT_FIELDS, "exit count", exit_counts)
    if output_path:
        write_csv(result, output_path)
    return result


def speeder_job(spark: SparkSession, input_path: str, speed, window_seconds, start_segment,
                end_segment, output_path: str | None = None) -> DataFrame:
    """The speeder report; reads fields 0, 1, 2, 3, 5 and 6."""
    speed = require_int("speed", speed)
    window_seconds = require_int("time", window_seconds)
    start_segment = require_int("startSegment", start_segment)
    end_segment = require_int("endSegment", end_segment)
    if window_seconds < 1:
        raise ValueError(f"window length must be at least 1 second, got {window_seconds}")
    require_new(spark, output_path)
    result = checked_result(
        spark, input_path, SPEEDER_FIELDS, "speeder report",
        lambda reports: speeder_report(reports, speed, window_seconds, start_segment, end_segment))
    if output_path:
        write_csv(result, output_path)
    return result


def write_segment_outputs(hours: DataFrame, speeds_path: str | None = None,
                          fastest_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Averages and fastest vehicles from one table of closed vehicle-hours.

    If either output exists, neither is written.
    """
    require_new(hours.sparkSession, speeds_path, fastest_path)
    speeds, fastest = hours.select("vid", "xway", "avg_spd"), fastest_of_closed_hours(hours)
    for output, path in ((speeds, speeds_path), (fastest, fastest_path)):
        if path:
            write_csv(output, path)
    return speeds, fastest


def segment_job(spark: SparkSession, input_path: str, segment,
                speeds_path: str | None = None,
                fastest_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Segment averages and fastest vehicles; reads fields 0, 1, 2, 3 and 6."""
    segment = require_int("segment", segment)
    require_new(spark, speeds_path, fastest_path)
    hours = checked_result(spark, input_path, SEGMENT_FIELDS, "segment speeds",
                           lambda reports: closed_vehicle_hours(reports, segment))
    return write_segment_outputs(hours, speeds_path, fastest_path)


def ingest_job(spark: SparkSession, input_path: str, reports_path: str,
               quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Load raw report files into a typed reports table and a quarantine.

    Lines keep their file name and line number; lines whose fields 0 to 6
    do not all parse go unchanged to the quarantine.  Returns both tables
    read back.
    """
    write_ingest(read_text_lines(spark, input_path), reports_path, quarantine_path)
    return spark.read.parquet(reports_path), spark.read.parquet(quarantine_path)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="laneflow.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    ex = sub.add_parser("exit-counts")
    ex.add_argument("--input", required=True)
    ex.add_argument("--output")
    sp = sub.add_parser("speeders")
    sp.add_argument("--input", required=True)
    for flag in ("--speed", "--time", "--startSegment", "--endSegment"):
        sp.add_argument(flag, required=True)
    sp.add_argument("--output")
    sg = sub.add_parser("segment")
    sg.add_argument("--input", required=True)
    sg.add_argument("--segment", required=True)
    sg.add_argument("--output1")
    sg.add_argument("--output2")
    ig = sub.add_parser("ingest")
    ig.add_argument("--input", required=True)
    ig.add_argument("--reports", required=True)
    ig.add_argument("--quarantine", required=True)
    args = parser.parse_args(argv)
    spark = build_session(f"laneflow-{args.job}")
    if args.job == "exit-counts":
        exit_count_job(spark, args.input, args.output)
    elif args.job == "speeders":
        speeder_job(spark, args.input, args.speed, args.time, args.startSegment,
                    args.endSegment, args.output)
    elif args.job == "segment":
        segment_job(spark, args.input, args.segment, args.output1, args.output2)
    else:
        ingest_job(spark, args.input, args.reports, args.quarantine)


if __name__ == "__main__":
    main()
