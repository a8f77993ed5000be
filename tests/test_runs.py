"""Per-file runs against a plain-Python version on generated raw lines."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from laneflow.plans.runs import (
    exit_counts_per_run,
    segment_outputs_per_run,
    speeder_report_per_run,
)
from tests.helpers import rows
from tests.test_brute_force import trunc_div
from tests.test_fields import python_checks, python_field

good_line = st.tuples(st.integers(0, 8000), st.integers(1, 5), st.integers(0, 100),
                      st.integers(0, 2), st.integers(0, 4), st.integers(0, 1),
                      st.integers(4, 6)).map(lambda t: ",".join(map(str, t)) + ",1")
# Made-up malformed lines: a bad field in each position, a short line, a header.
bad_line = st.one_of(
    st.tuples(st.integers(0, 7), good_line).map(
        lambda t: ",".join("x" if i == t[0] else f for i, f in enumerate(t[1].split(",")))),
    st.just("1,2,3"),
    st.just("time,vid,spd,xway,lane,dir,seg,pos"),
)
files = st.dictionaries(st.sampled_from(["a", "b", "c", "d"]),
                        st.lists(st.one_of(good_line, good_line, good_line, bad_line),
                                 min_size=1, max_size=25),
                        min_size=1, max_size=4)


def lines_df(spark, data):
    return spark.createDataFrame([(f, i + 1, v) for f, vs in data.items()
                                  for i, v in enumerate(vs)],
                                 "file_name string, line_no int, value string")


def parsed(line):
    return [python_field(p) for p in line.split(",")] + [None] * 8


def brute_exit_runs(data):
    out = Counter()
    for f, vs in data.items():
        if not all(python_checks(v)[0] for v in vs):
            continue
        groups = defaultdict(list)
        for v in vs:
            t, _, _, x, lane = parsed(v)[:5]
            if lane == 4:
                groups[(t // 3600, x)].append(t)
        for (w, x), ts in groups.items():
            out[(f, min(ts), x, 4, len(ts))] += 1
    return out


def brute_speeder_runs(data, speed, ws, lo, hi):
    out = Counter()
    for f, vs in data.items():
        if not all(python_checks(v)[1] for v in vs):
            continue
        stage = defaultdict(list)
        for v in vs:
            t, vid, spd, x, _, d, seg = parsed(v)[:7]
            if d == 0 and lo <= seg <= hi:
                stage[(t // ws, vid, x)].append((t, spd))
        lists = defaultdict(list)
        for (w, vid, x), g in stage.items():
            if trunc_div(sum(s for _, s in g), len(g)) > speed:
                lists[(w, x)].append((min(t for t, _ in g), vid))
        for (w, x), g in lists.items():
            ids = " - ".join(str(v) for v in sorted(v for _, v in g))
            out[(f, min(t for t, _ in g), x, len(g), f"[ {ids} ]")] += 1
    return out


def brute_segment_runs(data, segment):
    speeds, fastest = Counter(), Counter()
    for f, vs in data.items():
        if not all(python_checks(v)[2] for v in vs):
            continue
        hours = defaultdict(list)
        for v in vs:
            t, vid, spd, x, _, _, seg = parsed(v)[:7]
            if seg == segment:
                hours[(t // 3600, vid)].append((t, x, spd))
        best = defaultdict(list)
        for (w, vid), g in hours.items():
            x = min((t, x) for t, x, _ in g)[1]
            avg = trunc_div(sum(s for *_, s in g), len(g))
            speeds[(f, vid, x, avg)] += 1
            best[(w, x)].append((-avg, vid))
        for (w, x), g in best.items():
            fastest[(f, min(g)[1], x, -min(g)[0])] += 1
    return speeds, fastest


@settings(max_examples=12, deadline=None)
@given(files)
def test_runs_against_python(spark, data):
    df = lines_df(spark, data)
    assert rows(exit_counts_per_run(df)) == brute_exit_runs(data)
    assert rows(speeder_report_per_run(df, 40, 1800, 4, 5)) == brute_speeder_runs(
        data, 40, 1800, 4, 5)
    speeds, fastest = brute_segment_runs(data, 5)
    got_speeds, got_fastest = segment_outputs_per_run(df, 5)
    assert rows(got_speeds) == speeds
    assert rows(got_fastest) == fastest
