"""What trips say about road segments: tolls by traffic, and travel times between segments.

A trip reaches a segment at its first report there.  Reports are reduced to
distinct seconds and segments first, so repeated reports change nothing and a
shared id has at most one row for each second and segment of the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneflow.operators.filters import EASTBOUND
from laneflow.operators.trips import MAX_GAP, in_runs

MINUTE = 60
HOUR = 3600
#: Price of a segment without traffic, in cents; every vehicle there adds one.
BASE_CENTS = 10
#: Travel times take about so many reports in one task: each brings a passage for every segment before it.
TASK_REPORTS = 500_000

TRIP = ["vid", "xway", "dir"]


def _places(reports: DataFrame) -> DataFrame:
    return reports.select(*TRIP, "time", "seg").distinct()


def segments_reached(places: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """When each trip first reached each of its segments: ``vid, xway, dir, _run, seg, time``."""
    return in_runs(places, TRIP, max_gap).groupBy(*TRIP, "_run", "seg").agg(F.min("time").alias("time"))


def toll_bills(reports: DataFrame, base_cents: int = BASE_CENTS, max_gap: int = MAX_GAP) -> DataFrame:
    """Each vehicle's segments and tolls per expressway.

    A trip pays once for every segment it reaches: the base price and a cent for
    each vehicle seen there in the clock minute before.
    """
    places = _places(reports)
    minute = F.floor(F.col("time") / MINUTE)
    road = ["xway", "dir", "seg", "_minute"]
    traffic = (places.select("xway", "dir", "seg", (minute + 1).alias("_minute"), "vid").distinct()
               .groupBy(*road).agg(F.count("*").alias("_vehicles")))
    payments = segments_reached(places, max_gap).withColumn("_minute", minute).join(traffic, road, "left")
    cents = base_cents + F.coalesce("_vehicles", F.lit(0))
    return payments.groupBy("vid", "xway").agg(F.count("*").alias("segment_count"), F.sum(cents).alias("toll_cents"))


def travel_times(reports: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Median seconds from every segment to every later one, by hour of departure.

    A trip has one row per segment of the road, so the pairs it gives are bounded
    by the length of the road.  They are counted by duration before any shuffle;
    the median is read off these counts.  Trips are dealt out to more tasks the
    more reports there are, so the counts that one task holds don't grow.
    """
    tasks = max(reports.sparkSession.sparkContext.defaultParallelism, reports.count() // TASK_REPORTS)
    reached = segments_reached(_places(reports).repartition(tasks, *TRIP), max_gap)
    trips = reached.groupBy(*TRIP, "_run").agg(F.collect_list(F.struct("seg", "time")).alias("_stops"))
    starts = trips.select("xway", "dir", "_stops", F.explode("_stops").alias("_from"))

    def is_later(stop):
        ahead = F.when(F.col("dir") == EASTBOUND, stop.seg > F.col("_from.seg")).otherwise(stop.seg < F.col("_from.seg"))
        return ahead & (stop.time > F.col("_from.time"))

    passages = starts.select(
        "xway", "dir", F.col("_from.seg").alias("from_seg"), F.col("_from.time").alias("_left"),
        F.explode(F.filter("_stops", is_later)).alias("_to"))
    row = ["xway", "dir", "from_seg", "to_seg", "window_start"]
    durations = passages.select(
        "xway", "dir", "from_seg", F.col("_to.seg").alias("to_seg"),
        (F.floor(F.col("_left") / HOUR) * HOUR).cast("int").alias("window_start"),
        (F.col("_to.time") - F.col("_left")).alias("_seconds")).groupBy(*row, "_seconds").agg(F.count("*").alias("_n"))
    shorter = Window.partitionBy(*row).orderBy("_seconds").rowsBetween(Window.unboundedPreceding, 0)
    counted = durations.select(*row, "_seconds", F.sum("_n").over(shorter).alias("_until"),
                               F.sum("_n").over(Window.partitionBy(*row)).alias("trip_count"))
    return (counted.where(2 * F.col("_until") >= F.col("trip_count"))
            .groupBy(*row, "trip_count").agg(F.min("_seconds").alias("median_seconds")))
