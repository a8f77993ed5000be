"""Relations that must hold between query results on the full sample tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from laneflow.operators.exits import exit_counts
from laneflow.operators.segments import segment_avg_speeds, segment_fastest
from laneflow.operators.speeders import speeder_report
from laneflow.plans import queries as q
from laneflow.sources.tables import position_reports, report_lines, segment_checks, speed_checks
from tests.helpers import rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def reports(spark, folder):
    return position_reports(spark, folder)


def test_exit_counts_sum_to_exit_rows(spark, folder, reports):
    total = q.exit_counts(spark, folder).agg(F.sum("report_count")).first()[0]
    assert total == reports.where("lane = 4").count()


def test_quarter_hours_sum_to_hours(spark, folder):
    quarters = Counter()
    for r in q.exit_counts_quarter_hour(spark, folder).collect():
        quarters[(r.first_time // 3600, r.xway)] += r.report_count
    hours = {(r.first_time // 3600, r.xway): r.report_count
             for r in q.exit_counts(spark, folder).collect()}
    assert dict(quarters) == hours


def test_speeder_counts_match_lists(spark, folder):
    for r in q.speeder_report(spark, folder).collect():
        assert r.vehicle_count == len(r.vids[2:-2].split(" - "))


def test_speeder_share_and_frequency_agree_with_report(spark, folder):
    report = {(r.first_time // 1800, r.xway): r.vehicle_count
              for r in q.speeder_report(spark, folder).collect()}
    share = {(r.first_time // 1800, r.xway): r.speeder_count
             for r in q.speeder_share(spark, folder).collect() if r.speeder_count > 0}
    assert share == report
    windows = q.speeder_frequency(spark, folder).agg(F.sum("speeding_windows")).first()[0]
    assert windows == sum(report.values())


def test_fastest_is_within_averages_and_top3(spark, folder):
    speeds = rows(q.segment_avg_speeds(spark, folder))
    fastest = rows(q.segment_fastest(spark, folder))
    assert not (fastest - speeds)
    top1 = q.segment_top3(spark, folder).where("rank = 1").select("vid", "xway", "avg_spd")
    assert rows(top1) == fastest
    hours = q.segment_vehicle_hour_speeds(spark, folder).select("vid", "xway", "avg_spd")
    assert rows(hours) == speeds


def test_all_segments_restrict_to_one(spark, folder):
    speeds = q.all_segments_avg_speeds(spark, folder).where("seg = 5").select(
        "vid", "xway", "avg_spd")
    assert rows(speeds) == rows(q.segment_avg_speeds(spark, folder))
    fastest = q.all_segments_fastest(spark, folder).where("seg = 5").select(
        "vid", "xway", "avg_spd")
    assert rows(fastest) == rows(q.segment_fastest(spark, folder))


def test_each_check_equals_a_separate_run(spark, folder, reports):
    all_speed = q.speeder_reports_all_checks(spark, folder)
    for c in speed_checks(spark, folder).collect():
        alone = speeder_report(reports, c.speed, c.window_seconds, c.start_segment,
                               c.end_segment)
        assert rows(all_speed.where(F.col("check_id") == c.check_id).drop("check_id")) == \
            rows(alone)
    speeds = q.segment_speeds_all_checks(spark, folder)
    fastest = q.segment_fastest_all_checks(spark, folder)
    for c in segment_checks(spark, folder).collect():
        assert rows(speeds.where(F.col("check_id") == c.check_id).drop("check_id")) == \
            rows(segment_avg_speeds(reports, c.segment))
        assert rows(fastest.where(F.col("check_id") == c.check_id).drop("check_id")) == \
            rows(segment_fastest(reports, c.segment))


def test_ingest_and_quarantine_partition_the_lines(spark, folder):
    lines = report_lines(spark, folder)
    keys = rows(q.report_ingest(spark, folder).select("file_name", "line_no")) + rows(
        q.report_quarantine(spark, folder).select("file_name", "line_no"))
    assert keys == rows(lines.select("file_name", "line_no"))
    audit = q.report_file_audit(spark, folder)
    assert audit.agg(F.sum("line_count")).first()[0] == lines.count()
    assert audit.where("rejected_lines = 0 and not (exit_run_ok and speeder_run_ok "
                       "and segment_run_ok)").count() == 0


def test_clean_files_run_like_ingested(spark, folder):
    clean = [r.file_name for r in q.report_file_audit(spark, folder)
             .where("rejected_lines = 0").collect()]
    ingested = q.ingested_exit_counts(spark, folder).where(F.col("file_name").isin(clean))
    run = q.exit_counts_run(spark, folder).where(F.col("file_name").isin(clean))
    assert rows(ingested) == rows(run)


def test_hour_summary_exits_match_exit_counts(spark, folder, reports):
    summary = {(r.window_start, r.xway): r.exit_reports
               for r in q.xway_hour_summary(spark, folder).collect() if r.exit_reports > 0}
    counts = {((r.first_time // 3600) * 3600, r.xway): r.report_count
              for r in exit_counts(reports).collect()}
    assert summary == counts
