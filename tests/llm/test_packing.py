import random
from collections import defaultdict

import pytest

from laneflow.llm import packing
from tests.llm.rows import SCHEMA, documents, words


def test_pieces_cover_every_word_once_without_conflicts(spark):
    data = documents(n=250)
    df = spark.createDataFrame(data, SCHEMA).selectExpr("*", "1 as size", "1 as copies", "1 as shard")
    pieces = packing.pack(df, room=100, shard_rows=60, source_pieces=1).collect()
    doc = {d[0]: d for d in data}
    covered, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        covered[p.doc_id].append((p.begin, p.end))
        sequences[p.sequence].append(p)
    for doc_id, text, *_ in data:
        ranges = sorted(covered[doc_id])
        assert sum(b - a for a, b in ranges) == len(words(text))
        assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    for own in sequences.values():
        assert sum(p.end - p.begin for p in own) <= 100
        assert sorted(p.place for p in own) == list(range(len(own)))
        sources = [doc[p.doc_id][3] for p in own if doc[p.doc_id][3] is not None]
        texts = ["".join(words(doc[p.doc_id][1])) for p in own]
        assert len(set(sources)) == len(sources) and len(set(texts)) == len(texts)


@pytest.mark.parametrize("sources", [1, 3, 20])
def test_sequences_are_full_and_sources_mixed(spark, sources):
    rng = random.Random(sources)
    data = [(i, " ".join(f"w{i}x{j}" for j in range(rng.choice([3, 20, 60, 150, 700]))), None,
             f"s{min(rng.randrange(sources), rng.randrange(sources))}", 0) for i in range(600)]
    pieces = packing.pack(spark.createDataFrame(data, SCHEMA), room=500).toPandas()
    filled = (pieces["end"] - pieces["begin"]).groupby(pieces["sequence"]).sum()
    assert filled.mean() > 0.97 * 500
    pieces["source"] = pieces["doc_id"].map({d[0]: d[3] for d in data})
    rest = pieces[~pieces["sequence"].str.contains("w")]
    most = rest.groupby(["sequence", "source"]).size().groupby("source").max()
    even = rest.groupby("source").size() / rest["sequence"].nunique()
    assert (most <= packing.EVENNESS * even * 1.1 + 1).all()


def test_texts_of_one_cluster_never_share_a_sequence(spark):
    data = [(i, f"made up text number {i}", None, None, i % 5) for i in range(60)]
    pieces = packing.pack(spark.createDataFrame(data, SCHEMA), room=100, cluster="n_chars").collect()
    assert len({(p.sequence, p.doc_id % 5) for p in pieces}) == len(pieces) == 60


def test_best_fit_matches_a_plain_search():
    rng = random.Random(6)
    for _ in range(200):
        n = rng.randrange(40)
        sizes = sorted(rng.choices(range(1, 30), k=n), reverse=True)
        sources = [rng.choice([0, 1, 2, 4]) for _ in range(n)]
        copies = [rng.choice([0, 0, 1, 2]) for _ in range(n)]
        bins = []
        for i, bin_ in enumerate(packing.best_fit(sizes, sources, copies, 30)):
            fitting = [room for room, s, c in bins if room >= sizes[i] and not s & sources[i] and not c & copies[i]]
            if bin_ == len(bins):
                assert not fitting
                bins.append((30, 0, 0))
            else:
                assert bins[bin_][0] == min(fitting)
            room, s, c = bins[bin_]
            assert room >= sizes[i] and not s & sources[i] and not c & copies[i]
            bins[bin_] = (room - sizes[i], s | sources[i], c | copies[i])


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA)).collect() == []
