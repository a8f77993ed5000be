"""Traffic jams: connected stretches of slow road and time.

Reports are summed up per vehicle, segment and clock minute, then per segment
and minute, a cell.  Slow cells of one road that touch in place or time, also at
a corner, belong to one jam.  A minute without any slow cell separates jams, so
each busy period of a road is joined by itself.  It has at most one row per
segment and minute, however many vehicles stand in the jam.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneflow.operators.trips import in_runs
from laneflow.sources.storage import stored

SLOW_MPH = 40
MINUTE = 60
CELLS = "xway int, dir int, seg int, minute long, start_minute long, start_seg int"


def join_cells(cells: list[tuple[int, int]]) -> list[int]:
    """For each cell (minute, segment) of an ascending list, the place of the first cell that it is connected with."""
    place = {cell: i for i, cell in enumerate(cells)}
    first = list(range(len(cells)))

    def root(i: int) -> int:
        while first[i] != i:
            first[i] = first[first[i]]
            i = first[i]
        return i

    for i, (minute, seg) in enumerate(cells):
        for earlier in ((minute, seg - 1), (minute - 1, seg - 1), (minute - 1, seg), (minute - 1, seg + 1)):
            if earlier in place:
                a, b = root(i), root(place[earlier])
                first[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(cells))]


def _label(period: pd.DataFrame) -> pd.DataFrame:
    period = period.sort_values(["minute", "seg"], ignore_index=True)
    starts = period.loc[join_cells(list(zip(period["minute"], period["seg"])))]
    period["start_minute"], period["start_seg"] = starts["minute"].to_numpy(), starts["seg"].to_numpy()
    return period[["xway", "dir", "seg", "minute", "start_minute", "start_seg"]]


def traffic_jams(reports: DataFrame, slow: int = SLOW_MPH) -> DataFrame:
    """One row per jam: where and when it began, its extent and end, its cells and the vehicles caught in it.

    A cell is slow if the mean speed of its reports, rounded toward zero, is below ``slow``.
    """
    cell, jam = ["xway", "dir", "seg", "minute"], ["xway", "dir", "start_minute", "start_seg"]
    visits = reports.groupBy("xway", "dir", "seg", F.floor(F.col("time") / MINUTE).alias("minute"), "vid").agg(
        F.sum("spd").alias("total"), F.count("*").alias("n"))
    means = visits.groupBy(*cell).agg(F.expr("sum(total) div sum(n)").alias("mean"))
    periods = in_runs(means.where(F.col("mean") < slow).select(*cell, F.col("minute").alias("time")), ["xway", "dir"], 1)
    jams = stored(periods.select(*cell, "_run").groupBy("xway", "dir", "_run").applyInPandas(_label, CELLS), "jam-cells")
    extents = jams.groupBy(*jam).agg(
        F.max("minute").alias("last"), F.min("seg").alias("min_seg"), F.max("seg").alias("max_seg"),
        F.count("*").alias("cell_count"))
    caught = (visits.select(*cell, "vid").join(jams, cell).select(*jam, "vid").distinct()
              .groupBy(*jam).agg(F.count("*").alias("vehicle_count")))
    return extents.join(caught, jam).select(
        "xway", "dir", (MINUTE * F.col("start_minute")).cast("int").alias("start_time"), "start_seg",
        (MINUTE * (F.col("last") + 1)).cast("int").alias("end_time"), "min_seg", "max_seg", "cell_count",
        "vehicle_count")
