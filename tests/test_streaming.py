"""Streaming plans equal batch on bounded input, restart cleanly, drop late rows."""

import os
import tempfile
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laneflow.functions.time import EventTimeBuckets
from laneflow.operators.exits import exit_counts
from laneflow.operators.segments import segment_avg_speeds, segment_fastest
from laneflow.operators.speeders import speeder_report
from laneflow.streaming.replay import (
    EndOfInput,
    await_all,
    report_stream,
    rows_dropped_as_late,
    run_to_end,
    start_to_files,
)
from tests.helpers import reports_df, rows
from tests.test_golden import GOLDEN


def write_batches(spark, folder, batches):
    """Each batch becomes one parquet file, with increasing modification times."""
    base = time.time() - 1000
    for i, batch in enumerate(batches):
        path = f"{folder}/batch-{i:03d}"
        reports_df(spark, batch).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (base + i * 10, base + i * 10))


def replay(spark, scratch, build, batches, lateness="10800 seconds", name="q"):
    src = f"{scratch}/{name}/src"
    write_batches(spark, src, batches)
    stream = report_stream(spark, f"{src}/*", max_files_per_trigger=1)
    marker = EndOfInput(spark, f"{scratch}/{name}/end")
    result = build(stream, EventTimeBuckets(lateness, marker))
    out = f"{scratch}/{name}/out"
    run_to_end(start_to_files(result, out, f"{scratch}/{name}/cp", available_now=False), marker)
    return spark.read.parquet(out)


BUILDS = {
    "exit_counts": lambda s, b: exit_counts(s, 3600, b),
    "speeder_report": lambda s, b: speeder_report(s, 60, 60, 10, 12, b),
    "segment_avg_speeds": lambda s, b: segment_avg_speeds(s, 11, b),
    "segment_fastest": lambda s, b: segment_fastest(s, 11, b),
}


@pytest.mark.parametrize("name", sorted(BUILDS))
def test_stream_equals_batch(spark, scratch, name):
    batches = [GOLDEN[:7], GOLDEN[7:14], GOLDEN[14:]]
    streamed = replay(spark, scratch, BUILDS[name], batches, name=name)
    from laneflow.functions.time import BATCH
    assert rows(streamed) == rows(BUILDS[name](reports_df(spark, GOLDEN), BATCH))


def exit_line(t):
    return (t, 1, 50, 0, 4, 0, 11, 0)


def test_late_row_still_accepted_right_after_watermark_moves(spark, scratch):
    batches = [[exit_line(10), exit_line(3700)], [exit_line(20)]]
    got = replay(spark, scratch, BUILDS["exit_counts"], batches, "0 seconds", "late1")
    assert rows(got) == Counter([(10, 0, 4, 2), (3700, 0, 4, 1)])


def test_late_row_dropped_for_closed_window(spark, scratch):
    batches = [[exit_line(10), exit_line(3700)], [exit_line(3800)],
               [exit_line(20), exit_line(3650)]]
    got = replay(spark, scratch, BUILDS["exit_counts"], batches, "0 seconds", "late2")
    assert rows(got) == Counter([(10, 0, 4, 1), (3650, 0, 4, 3)])


def test_dropped_rows_are_reported(spark, scratch):
    for name, last, dropped in (("late", 20, True), ("in-time", 3900, False)):
        src = f"{scratch}/{name}/src"
        write_batches(spark, src, [[exit_line(10), exit_line(3700)], [exit_line(3800)], [exit_line(last)]])
        marker = EndOfInput(spark, f"{scratch}/{name}/end")
        result = exit_counts(report_stream(spark, f"{src}/*", max_files_per_trigger=1), 3600,
                             EventTimeBuckets("0 seconds", marker))
        query = start_to_files(result, f"{scratch}/{name}/out", f"{scratch}/{name}/cp", available_now=False)
        run_to_end(query, marker)
        assert (rows_dropped_as_late(query) > 0) == dropped


def test_restart_from_checkpoint(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    marker = EndOfInput(spark, f"{scratch}/end")

    def start():
        stream = report_stream(spark, f"{src}/*")
        result = exit_counts(stream, 3600, EventTimeBuckets("10800 seconds", marker))
        return start_to_files(result, out, cp)

    reports_df(spark, GOLDEN[:8]).write.parquet(f"{src}/a")
    q = start()
    q.awaitTermination()
    assert spark.read.parquet(out).count() == 0
    reports_df(spark, GOLDEN[8:]).write.parquet(f"{src}/b")
    marker.close()
    q = start()
    q.awaitTermination()
    assert rows(spark.read.parquet(out)) == Counter([(10, 0, 4, 4), (25, 1, 4, 1),
                                                      (3600, 0, 4, 1)])


def test_marker_row_never_reaches_output(spark, scratch):
    got = replay(spark, scratch, BUILDS["exit_counts"], [GOLDEN], name="marker")
    assert got.where(F.col("first_time") > 10799).count() == 0


def write_text(path, rows_):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("".join(",".join(str(v) for v in r) + "\n" for r in rows_))


def test_text_stream_jobs(spark, scratch):
    from laneflow.sources.csv import read_csv_lines
    from laneflow.streaming.jobs import start_exit_count_stream, start_segment_streams
    write_text(f"{scratch}/in/a.csv", GOLDEN[:9])
    write_text(f"{scratch}/in/b.csv", GOLDEN[9:])
    marker = EndOfInput(spark, f"{scratch}/end")
    run_to_end(start_exit_count_stream(
        spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp", "10800 seconds", marker), marker)
    assert rows(read_csv_lines(spark, f"{scratch}/out")) == rows(spark.createDataFrame(
        [("10,0,4,4",), ("25,1,4,1",), ("3600,0,4,1",)], "line string"))
    markers = (EndOfInput(spark, f"{scratch}/e1"), EndOfInput(spark, f"{scratch}/e2"))
    hours, speeds, fastest = start_segment_streams(
        spark, f"{scratch}/in", f"{scratch}/speeds", f"{scratch}/fast", f"{scratch}/cp2", 11,
        "10800 seconds", markers)
    run_to_end(hours, markers[0])
    run_to_end(fastest, markers[1])
    speeds.processAllAvailable()
    speeds.stop()
    reports = reports_df(spark, GOLDEN)
    for folder, expected in (("speeds", segment_avg_speeds), ("fast", segment_fastest)):
        lines = expected(reports, 11).select(F.concat_ws(",", "vid", "xway", "avg_spd"))
        assert rows(read_csv_lines(spark, f"{scratch}/{folder}")) == rows(lines)


def test_streamed_text_files_load_like_the_batch_ingest(spark, scratch):
    from laneflow.plans.jobs import ingest_job
    from laneflow.streaming.jobs import start_ingest_streams
    # Made-up files with bad lines, blank lines, other line ends and none at the end.
    files = {"a.csv": "1,2,3,4,4,0,7,8\n\nx\n5,2,3,4,4,0,7\n", "b.csv": "6,2,3,4,4,0,7,8\r\n7,2,3,4,4,0,7,8",
             "c.csv": "", "d.csv": "\n", "e.csv": "\n\n8,2,3,4,4,0,7,8\n\n"}

    def load():
        await_all(*start_ingest_streams(spark, f"{scratch}/in", f"{scratch}/reports", f"{scratch}/quarantine",
                                        f"{scratch}/cp", available_now=True))

    os.makedirs(f"{scratch}/in")
    for i, (name, text) in enumerate(files.items()):
        with open(f"{scratch}/in/{name}", "w", newline="") as f:
            f.write(text)
        if i in (1, 4):
            load()
    batch = ingest_job(spark, f"{scratch}/in", f"{scratch}/r", f"{scratch}/q")
    for folder, expected in zip(("reports", "quarantine"), batch):
        assert expected.count() > 3
        assert rows(spark.read.parquet(f"{scratch}/{folder}")) == rows(expected)


def test_text_stream_fails_on_bad_line(spark, scratch):
    from laneflow.streaming.jobs import start_exit_count_stream
    write_text(f"{scratch}/in/a.csv", GOLDEN)
    with open(f"{scratch}/in/b.csv", "w") as f:
        # A made-up malformed line: the lane filter would drop it, the parse must not.
        f.write("x,2,3,4,1,0,7,8\n")
    q = start_exit_count_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp",
                                available_now=True)
    with pytest.raises(Exception) as failure:
        q.awaitTermination()
    assert "cannot parse report line: x,2,3,4,1,0,7,8" in str(failure.value)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(-8000, 10799), st.integers(0, 5), st.integers(0, 120),
                          st.integers(0, 2), st.integers(0, 4), st.integers(0, 1),
                          st.integers(4, 6), st.none()), min_size=1, max_size=80),
       st.integers(1, 4), st.integers(0, 10 ** 6))
def test_generated_stream_equals_batch(spark, rs, parts, salt):
    from laneflow.functions.time import BATCH
    rs = sorted(rs)
    cuts = [len(rs) * i // parts for i in range(parts + 1)]
    batches = [rs[a:b] for a, b in zip(cuts, cuts[1:]) if b > a]
    work = tempfile.mkdtemp(prefix=f"gen-{salt}-")
    for name in ("speeder_report", "segment_fastest"):
        streamed = replay(spark, work, BUILDS[name], batches, name=name)
        assert rows(streamed) == rows(BUILDS[name](reports_df(spark, rs), BATCH))


def test_reports_before_time_zero_are_not_late(spark, scratch):
    batch = [exit_line(-7300), exit_line(-3601), exit_line(-3600), exit_line(-1), exit_line(0)]
    got = replay(spark, scratch, BUILDS["exit_counts"], [batch], name="negative")
    assert rows(got) == Counter([(-7300, 0, 4, 1), (-3601, 0, 4, 1), (-3600, 0, 4, 2),
                                 (0, 0, 4, 1)])


@pytest.mark.parametrize("max_pairs", [0, 1_000_000])
def test_checks_with_mixed_windows_lose_no_report(spark, scratch, max_pairs):
    from laneflow.functions.time import BATCH
    from laneflow.operators import checks
    from laneflow.streaming.buckets import RowWindowBuckets
    checks_df = spark.createDataFrame([(1, 0, 60, 10, 12), (2, 0, 3600, 0, 99), (3, 0, 60, 7, 5)],
                                      "check_id bigint, speed int, window_seconds int, "
                                      "start_segment int, end_segment int")
    reports = [(t, t % 7, 50, 0, 1, 0, t // 30 % 15, None) for t in range(0, 7200, 30)]
    write_batches(spark, f"{scratch}/src", [reports[i:i + 20] for i in range(0, 240, 20)])
    stream = report_stream(spark, f"{scratch}/src/*", max_files_per_trigger=1)
    marker = EndOfInput(spark, f"{scratch}/end")

    def report(paired, buckets):
        return speeder_report(paired, "speed", "window_seconds", "start_segment", "end_segment",
                              buckets, ["check_id", "speed", "window_seconds"])

    result = report(checks.pair_speed_checks(stream, checks_df, max_pairs),
                    RowWindowBuckets("window_seconds", 3600, "60 seconds", marker))
    run_to_end(start_to_files(result, f"{scratch}/out", f"{scratch}/cp", available_now=False), marker)
    expected = report(checks.pair_speed_checks(reports_df(spark, reports), checks_df), BATCH)
    assert expected.count() > 30
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(expected)


def test_uncommitted_files_are_not_read(spark, scratch):
    from laneflow.sources.csv import read_csv_lines
    out = f"{scratch}/csv"
    src = f"{scratch}/src"
    write_batches(spark, src, [GOLDEN])
    marker = EndOfInput(spark, f"{scratch}/end")
    result = exit_counts(report_stream(spark, f"{src}/*"), 3600,
                         EventTimeBuckets("10800 seconds", marker))
    run_to_end(start_to_files(result, out, f"{scratch}/cp", "csv", available_now=False), marker)
    # A made-up leftover file, as a failed batch attempt could leave behind.
    with open(f"{out}/part-99999-leftover.csv", "w") as f:
        f.write("1,2,3,4\n")
    assert rows(read_csv_lines(spark, out)) == rows(spark.createDataFrame(
        [("10,0,4,4",), ("25,1,4,1",), ("3600,0,4,1",)], "line string"))
