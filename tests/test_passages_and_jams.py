"""Tolls, travel times, jams and lateness against plain-Python versions on small generated rows."""

import random
from collections import Counter, defaultdict

import pytest

from laneflow.operators.jams import traffic_jams
from laneflow.operators.late import lateness_allowances
from laneflow.operators.passages import toll_bills, travel_times
from laneflow.operators.trips import stopped_vehicles
from tests.helpers import reports_df, rows


def drives(seed, vehicles=14):
    """Made-up drives with pauses, gaps, shared ids, repeated rows and missing positions."""
    rng = random.Random(seed)
    found = []
    for _ in range(vehicles):
        vid, xway, direction = rng.randrange(6), rng.randrange(2), rng.randrange(2)
        time, pos = rng.randrange(-90, 3700), rng.randrange(3, 9) * 5280
        for _ in range(rng.randrange(1, 14)):
            speed = rng.choice([0, 0, 20, 39, 40, 41, 90])
            found.append((time, vid, speed, xway, 1, direction, pos // 5280, rng.choice([pos, pos, pos, None])))
            time += rng.choice([30, 30, 30, 60, 61, 200])
            pos = max(0, pos + (1 - 2 * direction) * speed * 60)
    found += rng.choices(found, k=10)
    rng.shuffle(found)
    return found


def reached_segments(reports):
    times = defaultdict(lambda: defaultdict(set))
    for time, vid, _, xway, _, direction, seg, _ in reports:
        times[vid, xway, direction][time].add(seg)
    for key, seconds in times.items():
        trip, last = {}, None
        for time in sorted(seconds):
            if last is not None and time - last > 60:
                yield key, trip
                trip = {}
            for seg in seconds[time]:
                trip.setdefault(seg, time)
            last = time
        yield key, trip


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_toll_bills(spark, seed):
    reports = drives(seed)
    there = defaultdict(set)
    for time, vid, _, xway, _, direction, seg, _ in reports:
        there[xway, direction, seg, time // 60].add(vid)
    bills = defaultdict(lambda: [0, 0])
    for (vid, xway, direction), trip in reached_segments(reports):
        for seg, time in trip.items():
            bills[vid, xway][0] += 1
            bills[vid, xway][1] += 10 + len(there[xway, direction, seg, time // 60 - 1])
    assert rows(toll_bills(reports_df(spark, reports))) == Counter((*k, *v) for k, v in bills.items())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_travel_times(spark, seed):
    reports = drives(seed, 30)
    found = defaultdict(list)
    for (_, xway, direction), trip in reached_segments(reports):
        for a, left in trip.items():
            for b, there in trip.items():
                if there > left and (b > a if direction == 0 else b < a):
                    found[xway, direction, a, b, left // 3600 * 3600].append(there - left)
    expected = Counter((*k, len(v), sorted(v)[(len(v) - 1) // 2]) for k, v in found.items())
    assert expected and rows(travel_times(reports_df(spark, reports))) == expected


def test_travel_times_take_more_tasks_for_more_reports(spark, monkeypatch):
    reports = reports_df(spark, drives(4, 30)).coalesce(1)
    expected = rows(travel_times(reports))
    monkeypatch.setattr("laneflow.operators.passages.TASK_REPORTS", 2)
    found = travel_times(reports)
    tasks = reports.count() // 2
    assert tasks > 50 and f", {tasks})" in found._jdf.queryExecution().executedPlan().toString()
    assert rows(found) == expected


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_traffic_jams(spark, seed):
    reports = drives(seed, 40)
    cells = defaultdict(list)
    for time, vid, speed, xway, _, direction, seg, _ in reports:
        cells[xway, direction, time // 60, seg].append((speed, vid))
    slow = {c for c, seen in cells.items() if sum(s for s, _ in seen) // len(seen) < 40}
    expected = Counter()
    while slow:
        jam, edge = set(), [slow.pop()]
        while edge:
            jam.add(cell := edge.pop())
            near = {c for c in slow if c[:2] == cell[:2] and abs(c[2] - cell[2]) <= 1 and abs(c[3] - cell[3]) <= 1}
            slow -= near
            edge += near
        first, segs = min(jam), [c[3] for c in jam]
        expected[(*first[:2], 60 * first[2], first[3], 60 * (max(c[2] for c in jam) + 1), min(segs), max(segs),
                  len(jam), len({vid for c in jam for _, vid in cells[c]}))] += 1
    assert max(row[7] for row in expected) > 2
    assert rows(traffic_jams(reports_df(spark, reports))) == expected


def stop_and_go(seed):
    """A made-up jam: one segment where vehicles stand, creep on and stand again."""
    rng = random.Random(seed)
    found = []
    for vid in range(25):
        time, pos = rng.randrange(300), 5280 * 4
        for _ in range(25):
            found.append((time, vid, 0, 0, 1, 0, 4, pos))
            time += rng.choice([30, 30, 45, 90])
            pos += rng.choice([0, 0, 0, 1])
    return found


@pytest.mark.parametrize("reports", [drives(4, 120), stop_and_go(1)], ids=["drives", "jam"])
def test_stopped_vehicles(spark, reports):
    seconds = defaultdict(set)
    for time, vid, _, xway, _, direction, seg, pos in reports:
        if pos is not None:
            seconds[vid, xway, direction, seg, pos].add(time)
    stops = []
    for key, times in seconds.items():
        times = sorted(times)
        edges = [0, *(i for i in range(1, len(times)) if times[i] - times[i - 1] > 60), len(times)]
        stops += [(*key, times[a], times[b - 1]) for a, b in zip(edges, edges[1:]) if times[b - 1] > times[a]]
    expected = Counter((*s, len({o[0] for o in stops if o[1:4] == s[1:4] and o[0] != s[0] and o[5] <= s[6]
                                 and s[5] <= o[6]})) for s in stops)
    assert any(row[-1] for row in expected)
    assert rows(stopped_vehicles(reports_df(spark, reports))) == expected


def test_lateness_allowances(spark):
    rng = random.Random(5)
    lines = [(arrived := rng.randrange(0, 9000, 40), arrived - rng.choice([0, 5, 300, 4000, 7300]),
              rng.choice(["1", "4", "4", "4", "x"])) for _ in range(400)]
    taking = [(arrived, time) for arrived, time, lane in lines if lane == "4"]
    needed = Counter()
    for arrived, time in taking:
        ahead = max((t for a, t in taking if a < arrived), default=-10**6) - (time // 3600 + 1) * 3600
        needed[(ahead // 60 + 1) * 60 if ahead >= 0 else 0] += 1
    expected = Counter((a, n, sum(m for b, m in needed.items() if b > a)) for a, n in needed.items())
    df = spark.createDataFrame([(a, "f", i, f"{t},1,50,0,{lane},0,3,1") for i, (a, t, lane) in enumerate(lines)],
                               "arrived int, file_name string, line_no int, value string")
    assert len(expected) > 3 and rows(lateness_allowances(df)) == expected


def test_no_reports(spark):
    none = reports_df(spark, [])
    assert all(not query(none).collect() for query in (toll_bills, travel_times, traffic_jams))
