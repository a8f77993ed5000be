from collections import Counter, defaultdict

import numpy as np
import pytest

from laneflow.llm import mixing
from tests.llm.rows import SCHEMA, documents, words


def targets_by_resharing(sizes, weights=(5, 2, 1), share=1.5, limit=2):
    """Share by weight, stop sources at their limit and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in target]
        over = [s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > limit * sizes[s]]
        if not over:
            return target | {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        for s in over:
            target[s] = limit * sizes[s]
        left = share * sum(sizes.values()) - sum(target.values())


def test_mix_matches_targets(spark):
    data = documents(n=300)
    df = spark.createDataFrame(data, SCHEMA)
    got = {r.doc_id: r for r in mixing.mix(df, block=8, shard_words=3000).collect()}
    assert len(got) == len(data)
    sizes, taken = Counter(), Counter()
    for doc_id, text, _, source, _ in data:
        sizes[source] += len(words(text))
        taken[source] += got[doc_id].taken
        assert got[doc_id].size == len(words(text))
        assert 0 <= got[doc_id].taken <= 2 * got[doc_id].size
    expected = targets_by_resharing(sizes)
    for doc_id, _, _, source, _ in data:
        assert got[doc_id].source_size == sizes[source]
        assert got[doc_id].target == pytest.approx(expected[source])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 30
    again = {r.doc_id: r for r in mixing.mix(df.repartition(5), block=8, shard_words=3000).collect()}
    assert again == got


def test_mixed_documents_hold_the_words_taken(spark):
    data = documents(n=100)
    df = spark.createDataFrame(data, SCHEMA).selectExpr("*", "1 as size", "'x' as row", "2 as shard")
    taken = {r.doc_id: r.taken for r in mixing.mix(df, block=8).collect()}
    out = mixing.mixed_documents(df, block=8)
    assert out.columns == df.columns
    texts = defaultdict(list)
    for row in out.collect():
        texts[row.doc_id].append(row.text)
    whole = {d[0]: words(d[1]) for d in data}
    for doc_id, n in taken.items():
        assert sum(len(words(t)) for t in texts[doc_id]) == n
        for text in texts[doc_id]:
            assert " ".join(words(text)) in " ".join(whole[doc_id])


def test_empty_and_wordless_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(empty).collect() == []
    blank = spark.createDataFrame([(1, None, None, None, 0), (1, None, None, None, 0)], SCHEMA)
    assert [r.taken for r in mixing.mix(blank).collect()] == [0, 0]


def test_apportion_gives_each_seat_to_the_highest_quotient():
    rng = np.random.default_rng(3)
    for _ in range(200):
        votes = rng.integers(0, 50, rng.integers(1, 9)).astype(float)
        most = rng.integers(0, 12, len(votes))
        seats = int(rng.integers(0, 40))
        expected = np.zeros(len(votes), int)
        for _ in range(seats):
            quotients = np.where((expected < most) & (votes > 0), votes / (2 * expected + 1), -1)
            if quotients.max() < 0:
                break
            expected[quotients.argmax()] += 1
        got = mixing.apportion(votes, seats, most)
        assert got.sum() == expected.sum()
        assert (got <= most).all()
        highest_left = np.where(got < most, votes / (2 * got + 1), 0).max()
        lowest_given = np.where(got > 0, votes / (2 * got - 1), np.inf).min()
        assert lowest_given >= highest_left - 1e-9


def test_tiny_sources_reach_their_targets(spark):
    rows = [(i, " ".join(["word"] * 10), None, f"s{i:04}", 0) for i in range(1000)]
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.taken for r in found) >= 0.95 * sum(r.target for r in found) > 0
    assert all(abs(r.taken - r.target) <= 2 for r in found)
