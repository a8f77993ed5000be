"""What a vehicle's reports say when they are put in order: trips, stops and passages.

A vehicle on the road reports every half minute, so its reports fall into runs
whose times follow each other closely; a longer gap ends a run.  Reports are
first summed up per second, so however many a shared id or a repeated file
holds, a vehicle has one row for each second of the period at most when its
runs are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneflow.functions.aggregates import truncated_avg
from laneflow.operators.filters import EASTBOUND, EXIT_LANE
from laneflow.sources.storage import stored

MAX_GAP = 60
#: Stops meet gaps between stops in blocks of so many seconds.
MEETING_SECONDS = 600


def in_runs(seconds: DataFrame, by: list[str], max_gap: int) -> DataFrame:
    """Number the runs (``_run``) of each group from its rows, one for each ``time``."""
    line = Window.partitionBy(*by).orderBy("time")
    begins = F.col("time").cast("long") - F.lag("time").over(line) > max_gap
    marked = seconds.withColumn("_begins", F.coalesce(begins.cast("int"), F.lit(0)))
    return marked.withColumn("_run", F.sum("_begins").over(line.rowsBetween(Window.unboundedPreceding, 0)))


def vehicle_trips(reports: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """One row per trip of a vehicle in one direction of an expressway.

    ``entry_seg`` and ``exit_seg`` are where it was first and last seen, and
    ``exited`` tells whether it was seen in the exit lane.  Every report
    belongs to exactly one trip; a single one is a trip too.
    """
    by = ["vid", "xway", "dir"]
    seconds = reports.groupBy(*by, "time").agg(
        F.min("seg").alias("seg"), F.count(F.lit(1)).alias("n"), F.sum("spd").alias("total"),
        F.max(F.col("lane") == EXIT_LANE).alias("exit_lane"))
    trips = in_runs(seconds, by, max_gap).groupBy(*by, "_run").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.min_by("seg", "time").alias("entry_seg"), F.max_by("seg", "time").alias("exit_seg"),
        F.sum("n").alias("report_count"), F.sum("total").alias("total"), F.max("exit_lane").alias("exited"))
    return trips.select(*by, "start_time", "end_time", "entry_seg", "exit_seg", "report_count",
                        truncated_avg("total", "report_count").alias("avg_spd"), "exited")


def stopped_vehicles(reports: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """One row per stop: a vehicle that reports one position at least twice in a row.

    ``other_vehicles`` counts those with a stop in the same segment and
    direction meanwhile.  Reports without a position are left out.
    """
    place = ["xway", "dir", "seg"]
    by = ["vid", *place, "pos"]
    seconds = reports.where(F.col("pos").isNotNull()).select(*by, "time").distinct()
    stops = stored(in_runs(seconds, by, max_gap).groupBy(*by, "_run")
                   .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"))
                   .where("end_time > start_time").drop("_run"), "stops")

    # Stops of one vehicle that overlap count once, wherever in the segment they are.
    line = Window.partitionBy(*place, "vid").orderBy("start_time", "end_time", "pos")
    before = F.max("end_time").over(line.rowsBetween(Window.unboundedPreceding, -1))
    standing = stored(stops.withColumn("_begins", F.coalesce((F.col("start_time") > before).cast("int"), F.lit(0)))
                      .withColumn("_run", F.sum("_begins").over(line.rowsBetween(Window.unboundedPreceding, 0)))
                      .groupBy(*place, "vid", "_run")
                      .agg(F.min("start_time").alias("since"), F.max("end_time").alias("until")).drop("_run"), "standing")
    periods = stops.select(*place, "start_time", "end_time").distinct()
    # Of the vehicles that stood there, the stop itself always finds its own.
    others = F.col("_vehicles") - 1
    return (stops.join(_standing_meanwhile(standing, periods, place), [*place, "start_time", "end_time"])
            .select(*by, "start_time", "end_time", others.alias("other_vehicles")))


def _standing_meanwhile(standing: DataFrame, periods: DataFrame, place: list[str]) -> DataFrame:
    """``periods`` with ``_vehicles``, how many vehicles stood at the place at some time of each.

    Vehicles never meet each other one by one.  Those that began to stand by the
    end of a period, less those that had left before it, are two running counts
    with a row per second.  A vehicle that left and stood again within the period
    is in them once more for each such gap; equal gaps are counted as one row.
    """
    zero, one = F.lit(0), F.lit(1)
    moments = (standing.select(*place, F.col("since").alias("time"), one.alias("came"), zero.alias("left"))
               .union(standing.select(*place, F.col("until") + 1, zero, one))
               .union(periods.select(*place, "start_time", zero, zero))
               .union(periods.select(*place, "end_time", zero, zero)))
    until_now = Window.partitionBy(*place).orderBy("time")
    counts = moments.groupBy(*place, "time").agg(F.sum("came").alias("came"), F.sum("left").alias("left")).select(
        *place, "time", F.sum("came").over(until_now).alias("came"), F.sum("left").over(until_now).alias("left"))

    again = F.lead("since").over(Window.partitionBy(*place, "vid").orderBy("since"))
    gaps = (standing.select(*place, F.col("until").alias("gone"), again.alias("back")).where("back is not null")
            .groupBy(*place, "gone", "back").agg(F.count("*").alias("_n")))
    first, last = (F.floor(F.col(edge) / MEETING_SECONDS) for edge in ("start_time", "end_time"))
    repeated = (periods.withColumn("_block", F.explode(F.sequence(first, last)))
                .join(gaps.withColumn("_block", F.floor(F.col("gone") / MEETING_SECONDS)), [*place, "_block"])
                .where("start_time <= gone and back <= end_time")
                .groupBy(*place, "start_time", "end_time").agg(F.sum("_n").alias("_again")))
    return (periods.join(counts.select(*place, F.col("time").alias("end_time"), "came"), [*place, "end_time"])
            .join(counts.select(*place, F.col("time").alias("start_time"), "left"), [*place, "start_time"])
            .join(repeated, [*place, "start_time", "end_time"], "left")
            .select(*place, "start_time", "end_time",
                    (F.col("came") - F.col("left") - F.coalesce("_again", zero)).alias("_vehicles")))


def stretch_passage_speeders(reports: DataFrame, speed: int, start_segment: int, end_segment: int,
                             max_gap: int = MAX_GAP) -> DataFrame:
    """Eastbound vehicles that drove a whole stretch faster than ``speed`` on average.

    The average is the distance between the first and the last position over
    the time between them, in mph, rounded toward zero.
    """
    by = ["vid", "xway"]
    on_stretch = reports.where((F.col("dir") == EASTBOUND) & F.col("pos").isNotNull()
                               & F.col("seg").between(start_segment, end_segment))
    seconds = on_stretch.groupBy(*by, "time").agg(
        F.min("pos").alias("low"), F.max("pos").alias("high"),
        F.max(F.col("seg") == start_segment).alias("enters"), F.max(F.col("seg") == end_segment).alias("leaves"))
    passages = in_runs(seconds, by, max_gap).groupBy(*by, "_run").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.min_by("low", "time").alias("low"), F.max_by("high", "time").alias("high"),
        F.min_by("enters", "time").alias("enters"), F.max_by("leaves", "time").alias("leaves"))
    feet = F.col("high").cast("long") - F.col("low")
    elapsed = F.col("last_time").cast("long") - F.col("first_time")
    # 22 feet a second are 15 miles an hour.
    return (passages.where("last_time > first_time and enters and leaves")
            .select(*by, "first_time", "last_time", truncated_avg(15 * feet, 22 * elapsed).alias("avg_spd"))
            .where(F.col("avg_spd") > speed))
