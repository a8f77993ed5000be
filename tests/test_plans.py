"""Physical plans: pruned and pushed-down scans, JVM-only expressions,
hash aggregation with partial aggregates, and the expected exchanges."""

import pytest

from laneflow.plans import queries as q
from laneflow.plans.queries import segment_fastest


def formatted(df) -> str:
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", ["exit_counts", "speeder_report", "segment_avg_speeds",
                                  "segment_fastest", "segment_traffic_stats",
                                  "report_ingest", "exit_counts_run",
                                  "speeder_reports_all_checks"])
def test_no_python_in_plan(spark, folder, name):
    text = formatted(getattr(q, name)(spark, folder))
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEval" not in text


def test_exit_counts_scan_is_pruned_and_filtered(spark, folder):
    text = formatted(q.exit_counts(spark, folder))
    assert "PushedFilters: [IsNotNull(lane), EqualTo(lane,4)]" in text
    assert "ReadSchema: struct<time:int,xway:int,lane:int>" in text


def test_segment_aggregates_are_hash_based(spark, folder):
    text = formatted(segment_fastest(spark, folder))
    assert "SortAggregate" not in text
    assert text.count("HashAggregate") >= 4
    assert text.count("Arguments: hashpartitioning(") == 2


def test_speeder_report_two_exchanges(spark, folder):
    text = formatted(q.speeder_report(spark, folder))
    assert text.count("Arguments: hashpartitioning(") == 2
    assert "EqualTo(dir,0)" in text


def test_all_checks_broadcasts_checked_table(spark, folder):
    text = formatted(q.speeder_reports_all_checks(spark, folder))
    assert "BroadcastHashJoin" in text and "NestedLoop" not in text


def test_top3_limits_before_shuffle(spark, folder):
    text = formatted(q.segment_top3(spark, folder))
    assert "WindowGroupLimit" in text
