import hashlib
from collections import defaultdict

import numpy as np
import pytest

from laneflow.llm import exact_dedup, fuse_filter
from tests.llm.rows import SCHEMA, documents


def plain(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


@pytest.mark.parametrize("loads", [1, 2, 3])
def test_groups_match_plain_python(spark, loads, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_TEXTS", 20)
    data = documents(n=200)
    groups = defaultdict(list)
    for doc_id, text, *_ in data:
        groups[plain(text)].append((-len(text or ""), doc_id))
    got = exact_dedup.exact_duplicates(spark.createDataFrame(data, SCHEMA), loads).collect()
    assert len(got) == len(data)
    text_of = {d[0]: d[1] for d in data}
    for row in got:
        key = plain(text_of[row.doc_id])
        assert row.keep_id == min(groups[key])[1]
        assert row.group_size == len(groups[key])
        assert row.kept == (row.keep_id == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(key.encode()).hexdigest()


def test_one_document_of_each_group_stays(spark):
    data = documents(n=80)
    df = spark.createDataFrame(data + data[-3:], SCHEMA).selectExpr("*", "true as kept", "1 as bytes", "2 as key")
    out = exact_dedup.without_duplicates(df)
    assert out.columns == df.columns
    assert sorted(plain(r.text) for r in out.collect()) == sorted({plain(d[1]) for d in data})


def test_rows_with_repeated_or_missing_ids_stay_once(spark):
    rows = [(1, "same row"), (1, "same row"), (None, "no id"), (None, "no id either"), (2, "one copy"),
            (None, "one copy"), (1, "other text")]
    df = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], SCHEMA)
    assert sorted(r.text for r in exact_dedup.without_duplicates(df).collect()) == sorted({t for _, t in rows})
    assert exact_dedup.exact_duplicates(df).where("kept").count() == 5


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 100, 5_000, 200_000])
def test_filter_finds_all_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(0, 1 << 63, n, dtype=np.uint64)
    filter_ = fuse_filter.build(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.contains(filter_, keys).all()
    others = rng.integers(1 << 63, (1 << 64) - 1, 50_000, dtype=np.uint64)
    assert fuse_filter.contains(filter_, others).mean() < 0.01
    if n > 100_000:
        assert len(filter_) < 1.3 * n
