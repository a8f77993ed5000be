"""Raw text files: line numbering, the report jobs and their CSV outputs."""

import os

import pytest

from laneflow.plans.jobs import (
    UnparsableLine,
    exit_count_job,
    require_int,
    segment_job,
    speeder_job,
)
from laneflow.sources.csv import read_csv_lines
from laneflow.sources.text import read_text_lines
from tests.helpers import rows
from tests.test_golden import GOLDEN

GOLDEN_TEXT = "\n".join(",".join(str(v) for v in r) for r in GOLDEN) + "\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_line_numbers_across_splits(spark, scratch):
    files = {
        "a.csv": "".join(f"{i},{'x' * (i % 7)}\n" for i in range(1, 3001)),
        "b.csv": "first\n\nthird\n",
        "c.csv": "only line without newline",
    }
    for name, text in files.items():
        write(f"{scratch}/in/{name}", text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = rows(read_text_lines(spark, f"{scratch}/in"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {(name, i + 1, line) for name, text in files.items()
                for i, line in enumerate(text.split("\n")[:len(text.splitlines())])}
    assert set(got) == expected
    assert sum(got.values()) == len(expected)


def test_exit_count_job_writes_headerless_csv(spark, scratch):
    src = write(f"{scratch}/golden.csv", GOLDEN_TEXT)
    exit_count_job(spark, src, f"{scratch}/out")
    assert rows(read_csv_lines(spark, f"{scratch}/out")) == rows(
        spark.createDataFrame([("10,0,4,4",), ("25,1,4,1",), ("3600,0,4,1",)], "line string"))


def test_exit_count_job_refuses_to_overwrite(spark, scratch):
    src = write(f"{scratch}/golden.csv", GOLDEN_TEXT)
    exit_count_job(spark, src, f"{scratch}/out")
    with pytest.raises(Exception):
        exit_count_job(spark, src, f"{scratch}/out")


def test_bad_line_fails_even_when_filter_drops_it(spark, scratch):
    # Lane 1 would be filtered out, but the time field is parsed first.
    src = write(f"{scratch}/bad.csv", GOLDEN_TEXT + "x,2,3,4,1,0,7,8\n")
    with pytest.raises(UnparsableLine, match="x,2,3,4,1,0,7,8"):
        exit_count_job(spark, src, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_jobs_check_only_the_fields_they_read(spark, scratch):
    src = write(f"{scratch}/vid.csv", GOLDEN_TEXT + "1,x,3,4,4,0,7,8\n")
    assert exit_count_job(spark, src).count() == 4
    with pytest.raises(UnparsableLine):
        speeder_job(spark, src, 60, 60, 10, 12)
    with pytest.raises(UnparsableLine):
        segment_job(spark, src, 11)


def test_speeder_job_parameters(spark, scratch):
    src = write(f"{scratch}/golden.csv", GOLDEN_TEXT)
    speeder_job(spark, src, "60", "60", "10", "12", f"{scratch}/out")
    assert rows(read_csv_lines(spark, f"{scratch}/out")) == rows(spark.createDataFrame(
        [("5,0,2,[ 2 - 10 ]",), ("35,1,2,[ 6 - 10 ]",), ("60,1,1,[ 6 ]",)], "line string"))
    with pytest.raises(ValueError):
        speeder_job(spark, src, None, 60, 10, 12)
    with pytest.raises(ValueError):
        speeder_job(spark, src, "fast", 60, 10, 12)
    assert require_int("speed", "-5") == -5


def test_segment_job_two_outputs(spark, scratch):
    src = write(f"{scratch}/golden.csv", GOLDEN_TEXT)
    segment_job(spark, src, 11, f"{scratch}/speeds", f"{scratch}/fastest")
    speeds = rows(read_csv_lines(spark, f"{scratch}/speeds"))
    fastest = rows(read_csv_lines(spark, f"{scratch}/fastest"))
    assert sum(speeds.values()) == 7 and sum(fastest.values()) == 4
    assert not (fastest - speeds)


@pytest.mark.parametrize("taken", ["one", "two"])
def test_nothing_is_written_if_an_output_exists(spark, scratch, taken):
    from laneflow.plans.jobs import ingest_job
    src = write(f"{scratch}/golden.csv", GOLDEN_TEXT)
    write(f"{scratch}/{taken}/kept.txt", "mine")
    for run in (lambda: segment_job(spark, src, 11, f"{scratch}/one", f"{scratch}/two"),
                lambda: ingest_job(spark, src, f"{scratch}/one", f"{scratch}/two")):
        with pytest.raises(FileExistsError):
            run()
    assert os.listdir(f"{scratch}/{taken}") == ["kept.txt"]
    assert sum(os.path.exists(f"{scratch}/{name}") for name in ("one", "two")) == 1


def test_jobs_read_the_text_once(spark, scratch):
    src = write(f"{scratch}/golden.csv", GOLDEN_TEXT)
    result = exit_count_job(spark, src)
    os.remove(src)
    assert result.count() == 3


def test_ingest_job_keeps_file_and_line(spark, scratch):
    from laneflow.plans.jobs import ingest_job
    write(f"{scratch}/raw/r1.csv", GOLDEN_TEXT)
    # Made-up malformed lines: a header, a blank line and a bad vid.
    write(f"{scratch}/raw/r2.csv", "time,vid,spd,xway,lane,dir,seg,pos\n\n5,x,1,1,1,1,1,1\n"
          "7,1,2,3,4,0,5\n")
    reports, quarantine = ingest_job(spark, f"{scratch}/raw", f"{scratch}/reports",
                                     f"{scratch}/quarantine")
    assert reports.count() == len(GOLDEN) + 1
    assert rows(quarantine.select("file_name", "line_no")) == rows(spark.createDataFrame(
        [("r2.csv", 1), ("r2.csv", 2), ("r2.csv", 3)], "file_name string, line_no int"))
    last = reports.where("file_name = 'r2.csv'").first()
    assert (last.line_no, last.time, last.seg, last.pos) == (4, 7, 5, None)


def test_loaded_reports_can_be_skipped_by_segment(spark, scratch):
    from pathlib import Path

    from pyarrow.parquet import ParquetFile

    from laneflow.plans.jobs import ingest_job
    lines = [f"{t},{t % 50},60,0,1,0,{t * 7 % 100},{t}" for t in range(4000)]
    write(f"{scratch}/raw/r1.csv", "\n".join(lines) + "\n")
    # Small outputs would otherwise be merged into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        reports, _ = ingest_job(spark, f"{scratch}/raw", f"{scratch}/reports", f"{scratch}/quarantine")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = []
    for path in Path(f"{scratch}/reports").glob("*.parquet"):
        footer = ParquetFile(path).metadata
        seg = footer.schema.names.index("seg")
        groups += [footer.row_group(i).column(seg).statistics for i in range(footer.num_row_groups)]
    assert reports.count() == 4000 and len(groups) >= 8
    assert sum(group.min <= 5 <= group.max for group in groups) <= len(groups) / 4


def test_trusted_csv_reader(spark, scratch):
    from laneflow.operators.exits import exit_counts
    from laneflow.sources.csv import read_trusted_reports
    src = write(f"{scratch}/golden.csv", GOLDEN_TEXT)
    assert rows(exit_counts(read_trusted_reports(spark, src))) == rows(
        exit_count_job(spark, src))
    bad = write(f"{scratch}/bad/bad.csv", "x,2,3,4,4,0,7,8\n")
    with pytest.raises(Exception):
        read_trusted_reports(spark, bad).collect()


def test_line_numbers_in_compressed_files(spark, scratch):
    import gzip
    os.makedirs(f"{scratch}/gz", exist_ok=True)
    with gzip.open(f"{scratch}/gz/a.csv.gz", "wt") as f:
        f.write("".join(f"{i},x\n" for i in range(1, 501)))
    got = rows(read_text_lines(spark, f"{scratch}/gz"))
    assert got == rows(spark.createDataFrame(
        [("a.csv.gz", i, f"{i},x") for i in range(1, 501)],
        "file_name string, line_no int, value string"))


def test_same_file_names_in_two_folders_stay_apart(spark, tmp_path):
    for folder in ("north", "south"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.csv").write_text("1\n2\n")
    got = read_text_lines(spark, f"{tmp_path}/*").select("file_name", "line_no").collect()
    assert sorted(map(tuple, got)) == [("north/a.csv", 1), ("north/a.csv", 2), ("south/a.csv", 1), ("south/a.csv", 2)]


def test_numbering_lines_does_not_shuffle_them(spark, scratch):
    write(f"{scratch}/in/a.csv", "one\ntwo\n")
    plan = read_text_lines(spark, f"{scratch}/in")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("value", ["1_000", " 5", "5 ", "", "2147483648", "0x10"])
def test_parameters_are_plain_32_bit_integers(value):
    with pytest.raises(ValueError):
        require_int("speed", value)
