"""The three report jobs evaluated per raw file over a table of lines.

Each raw file is one run of a job.  A run fails, and gives no rows, when any
line of its file has a field that the job reads missing or unparsable, even
a line that the job's filter would have dropped.  Otherwise the job's result
is computed within the file.

All files are evaluated in one distributed plan that reads and parses the
lines once.  The job's first aggregation runs over every line: lines that
take part (parsable and passing the job's filter) are grouped by the job's
keys within their file; all other lines fall into one group per file whose
keys are null.  Every group also records whether all of its lines parsed.
That aggregate is checkpointed to the shared checkpoint folder; the per-file
pass flag and the job's result are both derived from it, and a semi-join
keeps the results of passing files.  Partial aggregation keeps a huge file
from becoming a hot spot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneflow.functions.time import BATCH
from laneflow.operators.exits import exit_window_aggregates
from laneflow.operators.filters import EASTBOUND, EXIT_LANE
from laneflow.operators.segments import (
    fastest_per_xway,
    vehicle_hour_aggregates,
    vehicle_hour_columns,
)
from laneflow.operators.speeders import speeder_lists, vehicle_window_aggregates
from laneflow.sources.lines import EXIT_FIELDS, SEGMENT_FIELDS, SPEEDER_FIELDS, typed_lines
from laneflow.sources.storage import shared_root

BY_FILE = ["file_name"]


def _window(seconds: int) -> Column:
    return F.floor(F.col("time") / seconds)


def first_stage_per_file(parsed: DataFrame, active: Column, keys: dict[str, Column],
                         aggregates: list[Column]) -> DataFrame:
    """One aggregation over every parsed line, checkpointed.

    Groups are (file_name, keys) for ``active`` lines and (file_name, null
    keys) for the rest.  ``_ok`` tells whether every line of the group
    parsed, ``_active`` how many active lines it holds.
    """
    group_keys = [F.when(active, expr).alias(name) for name, expr in keys.items()]
    stage = (parsed.groupBy("file_name", *group_keys)
             .agg(*aggregates, F.bool_and("ok").alias("_ok"),
                  F.count_if(active).alias("_active")))
    shared_root(parsed.sparkSession)
    return stage.checkpoint()


def results_of_passing_files(stage: DataFrame,
                             finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``finish`` applied to the active groups, kept for files that parse fully."""
    passing = (stage.groupBy("file_name").agg(F.bool_and("_ok").alias("_pass"))
               .where("_pass").select("file_name"))
    return finish(stage.where(F.col("_active") > 0)).join(passing, "file_name", "left_semi")


def exit_counts_per_run(lines: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """``file_name, first_time, xway, lane, report_count`` of passing runs."""
    parsed = typed_lines(lines, EXIT_FIELDS)
    active = F.col("ok") & (F.col("lane") == EXIT_LANE)
    stage = first_stage_per_file(parsed, active,
                                 {"w": _window(window_seconds), "xway": F.col("xway")},
                                 exit_window_aggregates(active))
    return results_of_passing_files(stage, lambda groups: groups.select(
        "file_name", "first_time", "xway", F.lit(EXIT_LANE).alias("lane"), "report_count"))


def speeder_report_per_run(lines: DataFrame, speed: int, window_seconds: int,
                           start_segment: int, end_segment: int) -> DataFrame:
    """``file_name, first_time, xway, vehicle_count, vids`` of passing runs."""
    parsed = typed_lines(lines, SPEEDER_FIELDS)
    active = (F.col("ok") & (F.col("dir") == EASTBOUND)
              & F.col("seg").between(start_segment, end_segment))
    keys = {"w": _window(window_seconds), "vid": F.col("vid"), "xway": F.col("xway")}
    stage = first_stage_per_file(parsed, active, keys, vehicle_window_aggregates(active))
    return results_of_passing_files(stage, lambda groups: speeder_lists(
        groups, speed, window_seconds, BATCH, BY_FILE))


def segment_hours_per_run(lines: DataFrame, segment: int) -> DataFrame:
    """The shared per-vehicle hourly stage of the segment job, per passing run."""
    parsed = typed_lines(lines, SEGMENT_FIELDS)
    active = F.col("ok") & (F.col("seg") == segment)
    stage = first_stage_per_file(parsed, active, {"w": _window(3600), "vid": F.col("vid")},
                                 vehicle_hour_aggregates(active))
    return results_of_passing_files(
        stage, lambda groups: groups.select(*vehicle_hour_columns(BY_FILE)))


def segment_outputs_per_run(lines: DataFrame, segment: int) -> tuple[DataFrame, DataFrame]:
    """Both outputs of passing runs from one shared stage, each ``file_name, vid, xway, avg_spd``.

    The first has every vehicle's hourly average, the second the fastest
    vehicle per hour and expressway.
    """
    hours = segment_hours_per_run(lines, segment)
    columns = ["file_name", "vid", "xway", "avg_spd"]
    return hours.select(columns), fastest_per_xway(hours, BATCH, BY_FILE).select(columns)
