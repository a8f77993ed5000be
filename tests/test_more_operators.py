"""Approximate statistics, table merge, late-line audit and check pairing."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from laneflow.functions.time import BATCH
from laneflow.operators import checks
from laneflow.operators.exits import exit_counts_with_start
from laneflow.operators.late import late_exit_lines
from laneflow.operators.merge import create_exit_count_table, merge_into_exit_count_table
from laneflow.operators.speeders import speeder_report
from laneflow.operators.traffic import approx_speed_quantiles, approx_vehicle_counts
from laneflow.sources.tables import position_reports, speed_checks
from tests.helpers import rows


@pytest.fixture(scope="module")
def reports(spark, data_root):
    return position_reports(spark, str(data_root / "sf0.01"))


def test_approx_vehicle_counts_within_five_percent(reports):
    approx = {(r.xway, r.window_start): (r.report_count, r.approx_vehicles)
              for r in approx_vehicle_counts(reports).collect()}
    exact = {(r.xway, r.window_start): (r.n, r.v) for r in reports.groupBy(
        "xway", (F.floor(F.col("time") / 3600) * 3600).cast("int").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("vid").alias("v")).collect()}
    assert approx.keys() == exact.keys()
    for key, (n, v) in exact.items():
        assert approx[key][0] == n
        assert abs(approx[key][1] - v) <= 0.05 * v


def test_approx_quantiles_are_actual_values_near_rank(reports):
    groups = defaultdict(list)
    for r in reports.select("xway", "time", "spd").collect():
        groups[(r.xway, (r.time // 3600) * 3600)].append(r.spd)
    got = {(r.xway, r.window_start): (r.p50_spd, r.p90_spd)
           for r in approx_speed_quantiles(reports).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, value in zip((0.5, 0.9), got[key]):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, s in enumerate(values) if s == value]
            assert ranks and any(abs(r - target) <= slack for r in ranks)


def test_merge_equals_counts_over_everything(spark, reports, scratch):
    first = reports.where(F.pmod("vid", F.lit(3)) == 0)
    second = reports.where(F.pmod("vid", F.lit(3)) != 0)
    create_exit_count_table(first, f"{scratch}/v1")
    merged = merge_into_exit_count_table(spark, f"{scratch}/v1", second, f"{scratch}/v2")
    assert rows(merged) == rows(exit_counts_with_start(reports))
    keys = merged.groupBy("window_start", "xway").count()
    assert keys.where("count > 1").count() == 0


def brute_late(lines, ws=3600):
    by_file = defaultdict(list)
    for f, n, t, lane in lines:
        if lane == 4:
            by_file[f].append((n, t))
    late = set()
    for f, items in by_file.items():
        seen = None
        for n, t in sorted(items):
            if seen is not None and seen >= (t // ws + 1) * ws:
                late.add((f, n, t))
            seen = t if seen is None else max(seen, t)
    return late


@pytest.mark.parametrize("chunk", [1, 3, 64])
def test_late_lines_against_brute_force(spark, chunk):
    rnd = random.Random(7)
    lines = []
    for f in ("a", "b", "c"):
        t = 0
        for n in range(1, 120):
            t += rnd.randint(0, 200)
            when = t - rnd.choice([0, 0, 0, 100, 4000])
            lines.append((f, n, when, rnd.choice([1, 4, 4])))
    text = [(f, n, f"{t},7,50,0,{lane},0,3,1") for f, n, t, lane in lines]
    # Lines that fail parsing take no part and move nothing.
    text += [("a", 1000, "x,7,50,0,4,0,3,1"), ("a", 1001, "99999,7,50,0,4x,0,3,1")]
    df = spark.createDataFrame(text, "file_name string, line_no int, value string")
    got = {tuple(r) for r in late_exit_lines(df, chunk_lines=chunk).collect()}
    assert got == brute_late(lines)


def test_speed_check_pairing_without_broadcast(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    reports, cks = position_reports(spark, folder), speed_checks(spark, folder)

    def report(paired):
        return speeder_report(paired, "speed", "window_seconds", "start_segment",
                              "end_segment", BATCH, ["check_id", "speed", "window_seconds"])

    small = report(checks.pair_speed_checks(reports, cks))
    large = report(checks.pair_speed_checks(reports, cks, max_pairs=0))
    assert rows(small) == rows(large)
    assert sum(rows(small).values()) > 0


def test_bounded_broadcast_checks_size(spark):
    df = spark.range(5)
    assert checks.bounded_broadcast(df, 5) is not None
    assert checks.bounded_broadcast(df, 4) is None



def test_checks_sharing_a_stretch(spark):
    from laneflow.operators.speeders import speeder_report as one_report
    from tests.helpers import reports_df
    from tests.test_golden import GOLDEN
    golden = reports_df(spark, GOLDEN)
    cks = spark.createDataFrame(
        [(1, 60, 60, 10, 12), (2, 70, 60, 10, 12), (3, 0, 3600, 0, 99), (4, 60, 60, 12, 10)],
        "check_id bigint, speed int, window_seconds int, start_segment int, end_segment int")
    got = checks.speeder_reports_for_checks(golden, cks)
    for c in cks.collect():
        alone = one_report(golden, c.speed, c.window_seconds, c.start_segment, c.end_segment)
        assert rows(got.where(F.col("check_id") == c.check_id).drop("check_id")) == rows(alone)
    assert got.where("check_id = 4").count() == 0
