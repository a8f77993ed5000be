import random

import pytest

from laneflow.llm import similarity_join
from laneflow.llm.components import components
from tests.llm.rows import SCHEMA, documents, lower, words


def shingles(text, n=5):
    tokens = words(lower(text))
    return {tuple(tokens[i:i + n]) for i in range(max(1, len(tokens) - n + 1))} if tokens else set()


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def near_copies(seed):
    """Invented groups of near copies around the threshold, with a passage that many texts share."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(400)}"
    passage, rows = [word() for _ in range(30)], []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([12, 60, 150]))]
        if rng.random() < 0.6:
            base[5:5] = passage
        for _ in range(rng.choice([1, 2, 12])):
            text = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 4])):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text[rng.choice([0, 0, 1, 3]):]))
    rng.shuffle(rows)
    return [(1000 + i, text, None, None, 0) for i, text in enumerate(rows)]


@pytest.mark.parametrize("data", [documents(n=200), near_copies(1), near_copies(2), near_copies(3)])
def test_components_match_brute_force(spark, data):
    sets = {d[0]: shingles(d[1]) for d in data}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    df = spark.createDataFrame(data, SCHEMA).selectExpr("*", "1 as key", "2 as a").repartition(3)
    got = similarity_join.similar_texts(df, block_runs=300, bucket_runs=500).collect()
    assert len(got) == len(data)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in got} == expected


def test_one_document_of_each_group_stays(spark):
    data = documents(n=60)
    df = spark.createDataFrame(data + data[:2], SCHEMA)
    groups = {r.component_id for r in similarity_join.similar_texts(df).collect()}
    out = similarity_join.one_of_each_group(df)
    assert out.columns == df.columns
    assert {r.doc_id for r in out.collect()} == groups


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(1, "a row loaded twice in full"), (1, "a row loaded twice in full"), (None, "a text without any id here"),
            (None, long), (5, long + " end"), (None, "start " + long)]
    df = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], SCHEMA)
    out = [r.text for r in similarity_join.one_of_each_group(df).collect()]
    assert len(out) == 3 and {"a row loaded twice in full", "a text without any id here"} < set(out)


def test_empty_table(spark):
    assert similarity_join.similar_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_match_plain_search(spark):
    rng = random.Random(3)
    for n in (0, 1, 30, 60):
        links = [(rng.randrange(50), rng.randrange(50)) for _ in range(n)] + [(100 + i, 101 + i) for i in range(n)]
        got = components(spark.createDataFrame(links, "a long, b long")).collect()
        ids = {i for pair in links if pair[0] != pair[1] for i in pair}
        assert sorted((r.key, r.component) for r in got) == sorted(smallest_reachable(ids, [
            link for link in links if link[0] != link[1]]).items())
