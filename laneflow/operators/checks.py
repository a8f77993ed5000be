"""Evaluate many parameter sets in one job.

A parameter table (speed checks or watched segments) is paired with the
reports it applies to, and the ordinary operators run with the parameters as
columns and the check id as an extra grouping key.  The parameter side is
broadcast only after its size is checked; beyond the bound the pairing falls
back to a shuffle join.  Speed checks that share a window length and a
stretch share their per-vehicle first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneflow.functions.time import BATCH
from laneflow.operators.filters import EASTBOUND
from laneflow.operators.speeders import speeder_lists, vehicle_windows

MAX_BROADCAST_CHECKS = 10_000
MAX_BROADCAST_PAIRS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_CHECKS) -> DataFrame | None:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else None."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else None


def _in_blocks(checks: DataFrame) -> DataFrame:
    """Each check with the ``_level, _block`` of the aligned blocks that cover its stretch.

    A block of level ``k`` holds ``2**k`` segments.  A stretch of any length
    needs two blocks per level at most, and no segment lies in two of them.
    """
    first = F.expr("shiftright(cast(start_segment as bigint) + shiftleft(1L, _level) - 1, _level)")
    end = F.expr("shiftright(cast(end_segment as bigint) + 1, _level)")
    blocks = F.array(F.when((first < end) & (first % 2 != 0), first),
                     F.when((first < end) & (end % 2 != 0), end - 1))
    return (checks.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(32))))
            .withColumn("_block", F.explode(F.array_compact(blocks))))


def pair_speed_checks(reports: DataFrame, checks: DataFrame,
                      max_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """Eastbound reports paired with every check whose stretch holds their segment.

    When the stretches add up to at most ``max_pairs`` segments, the table of
    (check, segment) pairs is broadcast.  Longer ones are covered with aligned
    blocks of segments, and a report meets a check in the one block that holds
    its segment.  Both are equality joins and work for streams too.  A check
    whose start is above its end pairs with nothing.
    """
    east = reports.where(F.col("dir") == EASTBOUND)
    valid = checks.where(F.col("start_segment") <= F.col("end_segment"))
    span = F.col("end_segment").cast("long") - F.col("start_segment").cast("long") + 1
    total = valid.agg(F.sum(span)).first()[0] or 0
    if total <= max_pairs:
        pairs = valid.withColumn("seg", F.explode(F.sequence("start_segment", "end_segment")))
        return east.join(F.broadcast(pairs), "seg")
    covers = _in_blocks(valid)
    levels = sorted(row[0] for row in covers.select("_level").distinct().collect())
    placed = (east.withColumn("_level", F.explode(F.array(*map(F.lit, levels))))
              .withColumn("_block", F.expr("shiftright(cast(seg as bigint), _level)")))
    return placed.join(covers, ["_level", "_block"]).drop("_level", "_block")


def pair_segment_checks(reports: DataFrame, checks: DataFrame,
                        max_broadcast_rows: int = MAX_BROADCAST_CHECKS) -> DataFrame:
    """Reports paired with every watched-segment check naming their segment."""
    watched = checks.select("check_id", F.col("segment").alias("seg"))
    small = bounded_broadcast(watched, max_broadcast_rows)
    return reports.join(small if small is not None else watched, "seg")


def speeder_reports_for_checks(reports: DataFrame, checks: DataFrame,
                               max_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """The speeder report for every check, tagged with ``check_id``.

    Checks that share a window length and a stretch differ only in their
    speed limit, and share the per-vehicle first stage.  That stage is
    computed once per distinct (window length, stretch) and then handed to
    each such check, so the reports are aggregated once per distinct stretch
    rather than once per check.
    """
    stretch = ["window_seconds", "start_segment", "end_segment"]
    stretches = checks.select(*stretch).distinct()
    paired = pair_speed_checks(reports, stretches, max_pairs)
    stage1 = vehicle_windows(paired, "window_seconds", "start_segment", "end_segment",
                             BATCH, stretch)
    limits = checks.select("check_id", "speed", *stretch)
    small = bounded_broadcast(limits)
    per_check = stage1.join(small if small is not None else limits, stretch)
    return speeder_lists(per_check, "speed", "window_seconds", BATCH, ["check_id"])
