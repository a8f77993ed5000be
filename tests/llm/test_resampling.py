import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from laneflow.llm import resampling
from laneflow.llm.tables import ranked
from tests.llm.rows import documents, lower

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, words string"


def features(text, longest):
    found = WORD.findall(lower(text))
    return [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def expected(docs, target, percent, longest, buckets, least_words):
    """The whole computation in plain Python."""
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in features(text, longest))

    corpus, wanted = count(text for _, text, _ in docs), count(target)
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets)
                                       / ((corpus[b] + 1) * (wanted.total() + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text, _ in docs:
        found = [gain[zlib.crc32(f.encode()) % buckets] for f in features(text, longest)]
        weight = sum(found) // len(found) if found else 0
        digest = hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        score = weight + math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2 ** 32)))
        rows.append((doc_id, len(found), weight, score, len(WORD.findall(text or "")) >= least_words))
    candidates = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = percent * len(candidates) // 100
    ranks = [(*r[:4], i + 1 if i < drawn else None) for i, r in enumerate(candidates)]
    return Counter(ranks + [(*r[:4], None) for r in rows if not r[4]])


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_equals_plain_python(spark, longest, buckets):
    rows = [(i, text, "x") for i, text, *_ in documents(5, 150)]
    rows += [(None, "a-b_c 9Ä " * 10, "x"), (7, rows[20][1], "x"), rows[30], rows[30], (8, "\x00\x7f--", None)]
    target = [rows[40][1], "Lo3 Lo4 Lo4", None, ""]
    found = resampling.resample(spark.createDataFrame(rows, DOCS).repartition(5),
                                spark.createDataFrame([(t,) for t in target], "text string"),
                                percent=30, longest=longest, buckets=buckets, least_words=10)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == expected(rows, target, 30, longest, buckets, 10)


def test_ngrams_overlap():
    patterns = resampling.ngram_patterns(2)
    found = resampling.ngrams(resampling.spaced_words("--One, TWO\n(three) é1"), patterns)
    assert [f.decode() for f in found] == ["one", "two", "three", "é1", "one two", "two three", "three é1"]


def test_empty_tables(spark):
    docs, target = spark.createDataFrame([], DOCS), spark.createDataFrame([], "text string")
    assert resampling.resample(docs, target).collect() == []
    one = spark.createDataFrame([(1, "a b", "x")], DOCS)
    assert [tuple(r)[:2] for r in resampling.resample(one, target).collect()] == [(1, 2)]


def test_ranks_of_repeated_rows(spark):
    rows = [(5,)] * 40 + [(i,) for i in range(10)] + [(None,)]
    found = ranked(spark.createDataFrame(rows, "n int").repartition(4), F.asc("n"))
    found = sorted(found.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == list(range(1, 52))
    assert [r.n for r in found] == [None, *sorted(r[0] for r in rows[:-1])]

