"""Hand-derived results for a small set of reports, covering every tie-break.

Rows pin down: half-open windows (59/60, 3599/3600); first_time is the first
report's time, not the window start; two exit reports of one vehicle count
twice; a mean of 60.5 truncates to 60 and is not speeding; westbound and
out-of-range rows leave the speeder report; a vehicle changing expressway is
listed twice in the speeder report and blended once in the segment averages;
ids sort numerically; a tie goes to the lowest vid; identical rows from
different hours survive; a speed of 0 can be the fastest in the last window.
"""

from collections import Counter

import pytest

from laneflow.operators.exits import exit_counts
from laneflow.operators.segments import segment_avg_speeds, segment_fastest
from laneflow.operators.speeders import speeder_report
from tests.helpers import parse_csv_rows, reports_df, rows

GOLDEN = parse_csv_rows("""
0,1,60,0,1,0,10,52800
5,10,90,0,2,0,11,58100
10,2,80,0,4,0,12,63400
15,3,99,0,4,1,11,58200
20,4,99,0,1,0,9,47600
25,5,99,1,4,0,13,68700
30,1,61,0,1,0,11,58300
35,10,71,1,2,0,11,58400
40,2,71,0,4,0,12,63500
59,6,61,1,3,0,10,52900
60,6,70,1,3,0,11,58500
90,7,70,1,1,1,11,58600
3599,8,20,0,4,1,50,264000
3600,8,20,0,4,1,50,264100
3630,3,99,0,1,1,11,58700
7300,9,0,2,0,0,11,58800
""")


@pytest.fixture(scope="module")
def golden(spark):
    return reports_df(spark, GOLDEN)


def test_exit_counts(golden):
    assert rows(exit_counts(golden)) == Counter([(10, 0, 4, 4), (25, 1, 4, 1), (3600, 0, 4, 1)])


def test_speeder_report(golden):
    got = rows(speeder_report(golden, 60, 60, 10, 12))
    assert got == Counter([(5, 0, 2, "[ 2 - 10 ]"), (35, 1, 2, "[ 6 - 10 ]"), (60, 1, 1, "[ 6 ]")])


def test_segment_avg_speeds(golden):
    got = rows(segment_avg_speeds(golden, 11))
    assert got == Counter([(1, 0, 61), (3, 0, 99), (6, 1, 70), (7, 1, 70), (10, 0, 80),
                           (3, 0, 99), (9, 2, 0)])


def test_segment_fastest(golden):
    got = rows(segment_fastest(golden, 11))
    assert got == Counter([(3, 0, 99), (6, 1, 70), (3, 0, 99), (9, 2, 0)])


def test_start_above_end_matches_nothing(golden):
    assert speeder_report(golden, 0, 60, 12, 10).count() == 0


def test_window_length_below_one_is_rejected(golden):
    with pytest.raises(ValueError):
        speeder_report(golden, 60, 0, 10, 12)


def test_packed_keys_at_integer_extremes(spark):
    lo, hi = -2147483648, 2147483647
    data = [(lo, hi, 0, lo, 0, 0, 5, None), (lo, lo, 0, hi, 0, 0, 5, None),
            (hi, lo, hi, hi, 0, 0, 5, None), (hi, hi, hi, lo, 0, 0, 5, None)]
    df = reports_df(spark, data)
    from laneflow.functions.aggregates import (
        first_by_time, pack_max_low_id, unpack_hi, unpack_lo, unpack_low_id)
    from pyspark.sql import functions as F
    first = df.agg(first_by_time().alias("k")).select(unpack_hi("k"), unpack_lo("k")).first()
    assert tuple(first) == (lo, lo)
    best = df.agg(F.max(pack_max_low_id("spd", "vid")).alias("k")).select(
        unpack_hi("k"), unpack_low_id("k")).first()
    assert tuple(best) == (hi, lo)
