"""Row filters and projections that feed the windowed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXIT_LANE = 4
EASTBOUND = 0


def _val(x: int | Column | str) -> Column:
    if isinstance(x, int):
        return F.lit(x)
    return F.col(x) if isinstance(x, str) else x


def exit_lane_reports(reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reports from the exit lane (lane 4), projected to time, xway, lane."""
    return reports.where(F.col("lane") == EXIT_LANE).select(*by, "time", "xway", "lane")


def eastbound_range_reports(reports: DataFrame, start_segment: int | Column | str,
                            end_segment: int | Column | str,
                            by: Sequence[str] = ()) -> DataFrame:
    """Eastbound reports with start_segment <= seg <= end_segment.

    Any lane and speed.  A start above the end matches nothing.
    """
    return (reports
            .where((F.col("dir") == EASTBOUND)
                   & F.col("seg").between(_val(start_segment), _val(end_segment)))
            .select(*by, "time", "vid", "spd", "xway", "dir", "seg"))


def segment_reports(reports: DataFrame, segment: int | Column | str,
                    by: Sequence[str] = ()) -> DataFrame:
    """Reports on one segment, in either direction and any lane."""
    return (reports.where(F.col("seg") == _val(segment))
            .select(*by, "time", "vid", "spd", "xway", "seg"))
