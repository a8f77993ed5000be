from collections import Counter
from math import log10

import numpy as np
import pytest

from laneflow.llm import backoff
from tests.llm.rows import SCHEMA, documents, lower, words

END, START = object(), object()


class Plain:
    """The same model in plain Python, by its formula."""

    def __init__(self, texts):
        self.counts = Counter(tuple(own[i:i + n]) for own in texts for n in range(1, backoff.ORDER + 1)
                              for i in range(len(own) - n + 1))
        single = {run[0]: n for run, n in self.counts.items() if len(run) == 1}
        self.tokens = sum(single.values()) - single.get(START, 0)
        self.distinct = len(single) - (START in single)

    def chance(self, context, word):
        count = self.counts[*context, word]
        if not context:
            return (count - 0.5 if count else 0.5 * self.distinct) / self.tokens
        strength = backoff.STRENGTHS[len(context) - 1]
        return (count + strength * self.chance(context[1:], word)) / (self.counts[context] + strength)

    def score(self, own):
        return sum(log10(self.chance(tuple(own[max(0, i - backoff.ORDER + 1):i]), own[i])) for i in range(1, len(own)))


@pytest.mark.parametrize("piece", [7, 1024])
def test_scores_match_plain_python(spark, piece):
    data = documents(n=150)
    tokens = {d[0]: [START, *words(lower(d[1])), END] for d in data}
    plain = Plain([own for doc_id, own in tokens.items() if doc_id % 5])
    n, distinct = plain.tokens, plain.distinct
    df = spark.createDataFrame(data, SCHEMA).selectExpr("*", "1 as score", "2 as learned").repartition(3)
    got = backoff.scores(df, backoff.F.col("doc_id") % 5 != 0, block_words=500, bucket_words=3000,
                         piece_words=piece).collect()
    assert len(got) == len(data)
    for row in got:
        own = tokens[row.doc_id]
        assert row.n_tokens == len(own) - 1
        assert row.n_known == sum(plain.counts[w,] > 0 for w in own[1:])
        assert row.train_tokens == n
        assert row.base_score == pytest.approx(sum(log10((plain.counts[w,] + 0.1) / (n + 0.1 * (distinct + 1)))
                                                   for w in own[1:]))
        assert row.score == pytest.approx(plain.score(own))


def test_chances_after_any_context_sum_to_one():
    texts = [[START, *text.split(), END] for text in ("a b a b c", "a b c", "c a b", "", "d")]
    plain = Plain(texts)
    every = {run[0] for run in plain.counts if len(run) == 1} - {START} | {"unknown"}
    for context in ((), ("a",), ("a", "b"), (START, "c"), ("d", "d")):
        assert sum(plain.chance(context, word) for word in every) == pytest.approx(1)


def test_nothing_learned_and_empty_tables(spark):
    df = spark.createDataFrame(documents(n=10), SCHEMA)
    got = backoff.scores(df, backoff.F.lit(False)).collect()
    assert len(got) == 10 and all(r.n_known == r.train_tokens == 0 and np.isfinite(r.score) for r in got)
    assert backoff.scores(df.limit(0), backoff.F.lit(True)).collect() == []
