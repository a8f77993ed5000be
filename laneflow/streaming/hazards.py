"""Warn vehicles that another one is standing still a few segments ahead.

For each segment and second, only the smallest and the largest id of the vehicles
standing there are kept.  That is enough to know whether another vehicle than a
given one stands there, however long the jam is.  What can be seen from a segment
within a minute is one short list, which every report there looks up: its length
is bounded by the road ahead, not by the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneflow.operators.filters import EASTBOUND

#: A vehicle stands if it was at the same position at most so many seconds before.
STILL_SECONDS = 60
#: How long a standing vehicle is warned of, and how many segments ahead.
WARN_SECONDS = 30
SEGMENTS_AHEAD = 4
MINUTE = 60

ROAD = ["xway", "dir", "seg"]


def standing_vehicles(reports: DataFrame) -> DataFrame:
    """``xway, dir, seg, vid, time`` of every report of a vehicle that stands."""
    before = Window.partitionBy("vid", *ROAD, "pos").orderBy(F.col("time").cast("long")).rangeBetween(-STILL_SECONDS, -1)
    return (reports.where(F.col("pos").isNotNull()).select(*ROAD, "vid", "time", F.count("*").over(before).alias("_before"))
            .where("_before > 0").drop("_before"))


def hazards_in_sight(standing: DataFrame) -> DataFrame:
    """``xway, dir, seg, _minute`` with the list ``_hazards`` of what stands ahead of that segment around then."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS_AHEAD)))
    step = F.when(F.col("dir") == EASTBOUND, 1).otherwise(-1)
    since = F.col("since").cast("long")
    minutes = F.sequence(F.floor(since / MINUTE), F.floor((since + WARN_SECONDS) / MINUTE))
    return (standing.groupBy(*ROAD, F.col("time").alias("since"))
            .agg(F.min("vid").alias("lowest"), F.max("vid").alias("highest"))
            .select("*", ahead.alias("_ahead"))
            .select("xway", "dir", (F.col("seg") - step * F.col("_ahead")).alias("seg"), F.explode(minutes).alias("_minute"),
                    F.struct("since", F.col("seg").alias("hazard_seg"), "lowest", "highest").alias("_hazard"))
            .groupBy(*ROAD, "_minute").agg(F.collect_list("_hazard").alias("_hazards")))


def warnings(reports: DataFrame) -> DataFrame:
    """Every report with another vehicle standing ahead: ``time, vid, xway, dir, seg, hazard_seg``, each once."""
    key = [*ROAD, "_minute"]
    # Dealt out by the key of the join first, so that repeated reports are dropped without another shuffle.
    driving = (reports.select("time", "vid", *ROAD, F.floor(F.col("time") / MINUTE).alias("_minute"))
               .repartition(*key).distinct())

    def is_warned_of(hazard):
        age = F.col("time").cast("long") - hazard.since
        return age.between(0, WARN_SECONDS) & ((F.col("vid") != hazard.lowest) | (F.col("vid") != hazard.highest))

    segments = F.array_distinct(F.transform(F.filter("_hazards", is_warned_of), lambda hazard: hazard.hazard_seg))
    return (driving.join(hazards_in_sight(standing_vehicles(reports)), key)
            .select("time", "vid", *ROAD, F.explode(segments).alias("hazard_seg")))
