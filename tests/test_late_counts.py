"""Reports dropped as late per arrival batch, against plain Python and across a restart."""

import random
import re
from collections import Counter, defaultdict

from laneflow.functions.time import EventTimeBuckets
from laneflow.sources.tables import ARRIVAL_SCHEMA
from laneflow.streaming import late
from laneflow.streaming.replay import EndOfInput, await_all, report_stream, run_to_end, start_to_files
from tests.helpers import rows


def exit_time(line):
    """The time of an exit-lane report, or None for any other line."""
    fields = line.split(",")
    if len(fields) < 5 or not all(re.fullmatch(r"[+-]?\d+", fields[i]) and -2 ** 31 <= int(fields[i]) < 2 ** 31
                                  for i in (0, 3, 4)):
        return None
    return int(fields[0]) if int(fields[4]) == 4 else None


def expected(arrivals):
    batches = defaultdict(list)
    for _, arrived, _, _, line in arrivals:
        if (time := exit_time(line)) is not None:
            batches[arrived // 300 * 300].append(time)
    found, latest = Counter(), -2 ** 40
    for start in sorted(batches):
        times = batches[start]
        found[start, len(times), sum(latest >= 3600 * (t // 3600 + 1) for t in times)] += 1
        latest = max(latest, *times)
    return found


def arrivals(seed, n):
    """A made-up feed: lines arrive late by up to two hours, and some are malformed."""
    rng = random.Random(seed)
    feed = []
    for i in range(n):
        time = rng.randrange(-4000, 14000)
        late_by = rng.choice([0, 5, 60, 7000])
        line = f"{time},7,50,{rng.randrange(3)},{rng.choice([1, 4, 4])},0,11,5"
        line = rng.choice([line] * 9 + ["", "time,vid", f" {line}", line.replace(",7,", ",x,", 1), f"{time},1,1,,4",
                                        "".join(chr(0xFF10 + int(c)) if c.isdigit() else c for c in line)])
        feed.append((max(time, 0) + late_by, line))
    feed.sort(key=lambda entry: entry[0])
    return [(i, arrived, f"f{i % 3}", i, line) for i, (arrived, line) in enumerate(feed)]


def test_a_restart_goes_on_with_the_latest_time(spark, scratch):
    feed = arrivals(2, 600)
    marker = EndOfInput(spark, f"{scratch}/end")

    def start_hours(available_now):
        source = report_stream(spark, f"{scratch}/feed/*", ARRIVAL_SCHEMA)
        return start_to_files(late.batch_hours(source, EventTimeBuckets("0 seconds", marker)), f"{scratch}/hours",
                              f"{scratch}/cp1", available_now=available_now)

    def run_counts():
        hours = report_stream(spark, f"{scratch}/hours", late.BATCH_HOURS_SCHEMA)
        await_all(start_to_files(late.dropped_per_batch(hours), f"{scratch}/counts", f"{scratch}/cp2"))
        return rows(spark.read.schema(late.COUNTS_SCHEMA).parquet(f"{scratch}/counts"))

    spark.createDataFrame(feed[:300], ARRIVAL_SCHEMA).write.parquet(f"{scratch}/feed/a")
    await_all(start_hours(True))
    first = run_counts()
    assert first and first < expected(feed)
    spark.createDataFrame(feed[300:], ARRIVAL_SCHEMA).write.parquet(f"{scratch}/feed/b")
    run_to_end(start_hours(False), marker)
    assert run_counts() == expected(feed)
