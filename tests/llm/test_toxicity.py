import random

from laneflow.llm import toxicity

DOCS, LABELS = "doc_id long, text string", "doc_id long, mild int, severe int"


def invented(seed, n, first=0):
    """Made-up texts: severe ones hold a bad stem with an ending that may be new, mild ones another."""
    rng = random.Random(seed)
    rows = []
    for i in range(first, first + n):
        severe = rng.random() < 0.3
        mild = severe or rng.random() < 0.3
        text = [rng.choice("abcdefgh") * rng.randint(2, 5) for _ in range(rng.choice([8, 40, 400]))]
        if mild:
            text.insert(rng.randrange(len(text)), "Grumbl" + rng.choice("xyzuvw") * 2)
        if severe:
            text.insert(rng.randrange(len(text)), "vilest" + rng.choice("xyzuvw") * 2 + ",")
        rows.append((i, " ".join(text), int(mild), int(severe)))
    return rows


def test_chain_recognises_held_out_texts(spark):
    train, held_out = invented(1, 500), invented(2, 200, 1000)
    odd = [(5000, None), (5001, ""), (5002, "!?"), (5002, "!?")]
    docs = spark.createDataFrame([r[:2] for r in train + held_out] + odd, DOCS).selectExpr("*", "1 as severe")
    labels = spark.createDataFrame([(r[0], *r[2:]) for r in train] + [(9999, 1, 1), (1, None, 0)], LABELS)
    categories = ("mild", "severe")
    models = toxicity.learn(docs, labels.where("doc_id <> 1"), categories)
    found = toxicity.predict(docs, models, categories).collect()
    assert len(found) == docs.count()
    got = {r.doc_id: r for r in found}
    right = [(got[i].mild > 0.5) == mild and (got[i].severe > 0.5) == severe for i, _, mild, severe in held_out]
    assert sum(right) > 0.95 * len(right)
    assert all(0 <= p <= 1 for r in found for p in r[1:])


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "text"), (1, "text"), (None, None)], DOCS)
    models = toxicity.learn(docs, spark.createDataFrame([], LABELS), ("mild", "severe"))
    found = toxicity.predict(docs, models, ("mild", "severe"))
    assert found.columns == ["doc_id", "mild", "severe"]
    assert [(r.mild, r.severe) for r in found.collect()] == [(None, None)] * 3
    assert toxicity.predict(docs.limit(0), models, ("mild", "severe")).collect() == []
