"""The three report jobs as streams over folders of raw text files.

New files in the input folder are read as they appear; every line must
parse in the fields the job reads, otherwise the query fails (a bad line is
never silently skipped).  Results are appended, one row per closed window,
as headerless CSV files; the checkpoint makes the output exactly-once across
restarts.  ``lateness`` is the watermark delay; ``"0 seconds"`` drops
reports for windows that have already closed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from laneflow.functions.time import EventTimeBuckets
from laneflow.operators.exits import exit_counts
from laneflow.operators.segments import CLOSED_HOURS_SCHEMA, closed_vehicle_hours, fastest_of_closed_hours
from laneflow.operators.speeders import speeder_report
from laneflow.sources.lines import EXIT_FIELDS, SEGMENT_FIELDS, SPEEDER_FIELDS, guarded_reports, ingest_report_lines
from laneflow.sources.text import text_line_stream
from laneflow.streaming.replay import make_folder, start_to_files


def text_report_stream(spark: SparkSession, input_dir: str, fields) -> DataFrame:
    """Typed reports from a folder of text files read as a stream."""
    return guarded_reports(spark.readStream.text(input_dir), fields)


def _start(result: DataFrame, output_dir: str, checkpoint_dir: str,
           available_now: bool) -> StreamingQuery:
    return start_to_files(result, output_dir, checkpoint_dir, fmt="csv",
                          available_now=available_now)


def start_exit_count_stream(spark: SparkSession, input_dir: str, output_dir: str,
                            checkpoint_dir: str, lateness: str = "0 seconds",
                            end_marker: Callable | None = None,
                            available_now: bool = False) -> StreamingQuery:
    """Hourly exit-lane counts over text report files."""
    reports = text_report_stream(spark, input_dir, EXIT_FIELDS)
    result = exit_counts(reports, 3600, EventTimeBuckets(lateness, end_marker))
    return _start(result, output_dir, checkpoint_dir, available_now)


def start_speeder_stream(spark: SparkSession, input_dir: str, output_dir: str,
                         checkpoint_dir: str, speed: int, window_seconds: int,
                         start_segment: int, end_segment: int,
                         lateness: str = "0 seconds", end_marker: Callable | None = None,
                         available_now: bool = False) -> StreamingQuery:
    """The speeder report over text report files."""
    reports = text_report_stream(spark, input_dir, SPEEDER_FIELDS)
    result = speeder_report(reports, speed, window_seconds, start_segment, end_segment,
                            EventTimeBuckets(lateness, end_marker))
    return _start(result, output_dir, checkpoint_dir, available_now)


def start_segment_streams(spark: SparkSession, input_dir: str, speeds_dir: str,
                          fastest_dir: str, checkpoint_dir: str, segment: int,
                          lateness: str = "0 seconds",
                          end_markers: tuple[Callable, Callable] | None = None
                          ) -> tuple[StreamingQuery, StreamingQuery, StreamingQuery]:
    """Segment averages and fastest vehicles from one folder.

    The first query alone reads the text and keeps the per-vehicle state; it
    appends closed vehicle-hours to a table beside the checkpoints.  The other
    two follow that table and write the averages and the fastest vehicles.
    ``end_markers`` belong to the first and the last query.
    """
    markers = end_markers or (None, None)
    hours_dir = f"{checkpoint_dir}/hours/table"
    reports = text_report_stream(spark, input_dir, SEGMENT_FIELDS)
    hours = start_to_files(closed_vehicle_hours(reports, segment, EventTimeBuckets(lateness, markers[0])),
                           hours_dir, f"{checkpoint_dir}/hours/checkpoint", available_now=False)
    make_folder(spark, hours_dir)
    closed = spark.readStream.schema(CLOSED_HOURS_SCHEMA).parquet(hours_dir)
    fastest = fastest_of_closed_hours(closed, EventTimeBuckets("0 seconds", markers[1]))
    return (hours,
            _start(closed.select("vid", "xway", "avg_spd"), speeds_dir, f"{checkpoint_dir}/speeds", False),
            _start(fastest, fastest_dir, f"{checkpoint_dir}/fastest", False))


def start_ingest_streams(spark: SparkSession, input_dir: str, reports_dir: str, quarantine_dir: str,
                         checkpoint_dir: str, available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Load new text files into typed reports and a quarantine, both with file name and line number."""
    accepted, rejected = ingest_report_lines(text_line_stream(spark, input_dir))
    return (start_to_files(accepted, reports_dir, f"{checkpoint_dir}/reports", available_now=available_now),
            start_to_files(rejected, quarantine_dir, f"{checkpoint_dir}/quarantine", available_now=available_now))


def main(argv=None) -> None:
    """Start a report job over a folder of text files and run until stopped.

    Example::

        python -m laneflow.streaming.jobs exit-counts --input in/ --output out/ \\
            --checkpoint cp/ --lateness "10 minutes"
    """
    import argparse

    from laneflow.plans.jobs import require_int
    from laneflow.session import build_session

    parser = argparse.ArgumentParser(prog="laneflow.streaming.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("exit-counts", "speeders", "segment"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--lateness", default="0 seconds")
        if name == "segment":
            p.add_argument("--segment", required=True)
            p.add_argument("--output1", required=True)
            p.add_argument("--output2", required=True)
        else:
            p.add_argument("--output", required=True)
        if name == "speeders":
            for flag in ("--speed", "--time", "--startSegment", "--endSegment"):
                p.add_argument(flag, required=True)
    args = parser.parse_args(argv)
    spark = build_session(f"laneflow-stream-{args.job}")
    if args.job == "exit-counts":
        queries = [start_exit_count_stream(spark, args.input, args.output, args.checkpoint,
                                           args.lateness)]
    elif args.job == "speeders":
        queries = [start_speeder_stream(
            spark, args.input, args.output, args.checkpoint, require_int("speed", args.speed),
            require_int("time", args.time), require_int("startSegment", args.startSegment),
            require_int("endSegment", args.endSegment), args.lateness)]
    else:
        queries = list(start_segment_streams(spark, args.input, args.output1, args.output2,
                                             args.checkpoint,
                                             require_int("segment", args.segment),
                                             args.lateness))
    spark.streams.awaitAnyTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


if __name__ == "__main__":
    main()
