"""Operators against straightforward Python versions on generated reports.

Generated reports include repeated rows, vehicles on several expressways,
negative times and ties, and are split across partitions at random.
"""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from laneflow.operators.audits import multi_xway_vehicle_hours, repeated_reports
from laneflow.operators.exits import exit_counts
from laneflow.operators.segments import segment_avg_speeds, segment_fastest, segment_top
from laneflow.operators.speeders import speeder_report, speeder_share
from laneflow.operators.traffic import segment_traffic_stats
from tests.helpers import reports_df, rows


def trunc_div(a, b):
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


report = st.tuples(
    st.integers(-4000, 11000),   # time
    st.integers(0, 6),           # vid
    st.integers(0, 120),         # spd
    st.integers(0, 2),           # xway
    st.integers(0, 4),           # lane
    st.integers(0, 1),           # dir
    st.integers(3, 6),           # seg
    st.one_of(st.none(), st.integers(0, 5)),  # pos
)
reports = st.lists(report, max_size=60).flatmap(
    lambda rs: st.lists(st.sampled_from(rs), max_size=20).map(lambda extra: rs + extra)
    if rs else st.just(rs))


def floor_div(a, b):
    return a // b


def brute_exit_counts(rs, ws=3600):
    groups = defaultdict(list)
    for t, v, s, x, lane, d, seg, p in rs:
        if lane == 4:
            groups[(floor_div(t, ws), x)].append(t)
    return Counter((min(ts), x, 4, len(ts)) for (w, x), ts in groups.items())


def brute_stage1(rs, ws, lo, hi):
    groups = defaultdict(list)
    for t, v, s, x, lane, d, seg, p in rs:
        if d == 0 and lo <= seg <= hi:
            groups[(floor_div(t, ws), v, x)].append((t, s))
    return {k: (min(t for t, _ in g), trunc_div(sum(s for _, s in g), len(g)))
            for k, g in groups.items()}


def brute_speeder_report(rs, speed, ws, lo, hi):
    out = defaultdict(list)
    for (w, v, x), (first, avg) in brute_stage1(rs, ws, lo, hi).items():
        if avg > speed:
            out[(w, x)].append((first, v))
    return Counter((min(f for f, _ in g), x, len(g),
                    "[ " + " - ".join(str(v) for v in sorted(v for _, v in g)) + " ]")
                   for (w, x), g in out.items())


def brute_vehicle_hours(rs, segment):
    groups = defaultdict(list)
    for t, v, s, x, lane, d, seg, p in rs:
        if seg == segment:
            groups[(floor_div(t, 3600), v)].append((t, x, s))
    return {k: (min((t, x) for t, x, _ in g)[1], trunc_div(sum(s for *_, s in g), len(g)))
            for k, g in groups.items()}


def brute_fastest(rs, segment):
    per = defaultdict(list)
    for (w, v), (x, avg) in brute_vehicle_hours(rs, segment).items():
        per[(w, x)].append((-avg, v))
    return Counter((min(g)[1], x, -min(g)[0]) for (w, x), g in per.items())


SETTINGS = settings(max_examples=15, deadline=None)


@SETTINGS
@given(reports, st.integers(1, 4))
def test_exit_counts(spark, rs, parts):
    df = reports_df(spark, rs).repartition(parts)
    assert rows(exit_counts(df)) == brute_exit_counts(rs)
    assert rows(exit_counts(df, 900)) == brute_exit_counts(rs, 900)


@SETTINGS
@given(reports, st.sampled_from([1, 60, 1800]), st.integers(0, 80))
def test_speeder_report(spark, rs, ws, speed):
    df = reports_df(spark, rs).repartition(3)
    got = rows(speeder_report(df, speed, ws, 4, 5))
    assert got == brute_speeder_report(rs, speed, ws, 4, 5)
    share = rows(speeder_share(df, speed, ws, 4, 5))
    assert sum(n for (_, _, _, n) in share.elements()) == sum(
        c for (_, _, c, _) in got.elements())


@SETTINGS
@given(reports)
def test_segment_speeds_and_fastest(spark, rs):
    df = reports_df(spark, rs).repartition(2)
    speeds = rows(segment_avg_speeds(df, 5))
    assert speeds == Counter((v, x, a) for (w, v), (x, a) in brute_vehicle_hours(rs, 5).items())
    fastest = rows(segment_fastest(df, 5))
    assert fastest == brute_fastest(rs, 5)
    assert not (fastest - speeds)
    top1 = Counter((v, x, a) for (_, x, rank, v, a) in rows(segment_top(df, 5, 3)).elements()
                   if rank == 1)
    assert top1 == fastest


@SETTINGS
@given(reports)
def test_audits_and_stats(spark, rs):
    df = reports_df(spark, rs).repartition(2)
    copies = Counter(rs)
    assert rows(repeated_reports(df)) == Counter(k + (n,) for k, n in copies.items() if n > 1)
    stats = rows(segment_traffic_stats(df))
    assert sum(r[4] for r in stats.elements()) == len(rs)
    multi = defaultdict(list)
    for t, v, s, x, *_ in rs:
        multi[(floor_div(t, 3600), v)].append((t, x))
    expected = Counter((w * 3600, v, len({x for _, x in g}), min(g)[1], len(g))
                       for (w, v), g in multi.items() if len({x for _, x in g}) >= 2)
    assert rows(multi_xway_vehicle_hours(df)) == expected


@SETTINGS
@given(reports, st.integers(0, 40))
def test_segment_slowdowns(spark, rs, drop):
    from laneflow.operators.traffic import segment_slowdowns
    df = reports_df(spark, rs).repartition(2)
    groups = defaultdict(list)
    for t, v, s, x, lane, d, seg, p in rs:
        groups[(x, d, seg, floor_div(t, 3600))].append(s)
    stats = {k: (trunc_div(sum(g), len(g)), len(g)) for k, g in groups.items()}
    expected = Counter()
    for (x, d, seg, w), (avg, n) in stats.items():
        prev = stats.get((x, d, seg, w - 1))
        if prev is not None and prev[0] - avg >= drop:
            expected[(x, d, seg, w * 3600, prev[0], avg, n)] += 1
    assert rows(segment_slowdowns(df, drop)) == expected
