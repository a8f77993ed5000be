"""Exit-lane report counts per expressway and tumbling window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneflow.functions.aggregates import only_when
from laneflow.functions.time import BATCH, BUCKET
from laneflow.operators.filters import EXIT_LANE, exit_lane_reports


def exit_window_aggregates(active: Column | None = None) -> list[Column]:
    """``first_time`` and ``report_count`` of a group, over ``active`` rows."""
    return [F.min(only_when(active, "time")).alias("first_time"),
            F.count(only_when(active, F.lit(1))).alias("report_count")]


def exit_windows(reports: DataFrame, window_seconds: int = 3600, buckets=BATCH,
                 by: Sequence[str] = ()) -> DataFrame:
    """One row per (by, window, xway) with exit-lane reports, window kept.

    Counts reports, not vehicles: repeated rows and a vehicle reporting twice
    from the exit lane each count.  ``first_time`` is the smallest time in the
    group, not the window start.  Partial aggregation before the shuffle keeps
    a hot expressway to one buffer per task.
    """
    rows = buckets.prepare(exit_lane_reports(reports, by))
    return (rows.groupBy(*by, buckets.key(window_seconds), "xway")
            .agg(*exit_window_aggregates()))


def exit_counts(reports: DataFrame, window_seconds: int = 3600, buckets=BATCH,
                by: Sequence[str] = ()) -> DataFrame:
    """Exit-lane counts: ``first_time, xway, lane, report_count``."""
    return exit_windows(reports, window_seconds, buckets, by).select(
        *by, "first_time", "xway", F.lit(EXIT_LANE).alias("lane"), "report_count")


def exit_counts_with_start(reports: DataFrame, window_seconds: int = 3600,
                           buckets=BATCH, by: Sequence[str] = ()) -> DataFrame:
    """Exit counts with the window start in seconds as ``window_start``."""
    return exit_windows(reports, window_seconds, buckets, by).select(
        *by, buckets.window_start(window_seconds).alias("window_start"), "first_time",
        "xway", F.lit(EXIT_LANE).alias("lane"), "report_count")


__all__ = ["BUCKET", "exit_counts", "exit_counts_with_start", "exit_window_aggregates",
           "exit_windows"]
