"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other.  Each is a logistic model on
the words of a text and their beginnings, and on the probabilities of the
categories before it.  For training, those probabilities come from models that
did not see the row (out of fold), as they will for new texts.

Texts are judged as a whole: a word counts once, however often it occurs.  A
null or empty text has no words and gets the base rates.  Rows without a label
are not learned from; without any labelled row nothing is known, and all
probabilities are null.  Every row is judged by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from laneflow.llm.tables import stored
from laneflow.llm.words import mixed, span_keys, text_bytes, text_chunks, words

#: Bounds of the model: labelled rows learned from, features told apart and features used per category.
SAMPLE_ROWS = 6000
FEATURES = 1 << 20
USED = 2048
#: Besides whole words, their first bytes count, for inflected and compound forms.
BEGINNINGS = (4, 5, 6)
FOLDS = 5
ROUNDS = 150
PENALTY = 1e-4


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every word and beginning; features may repeat."""
    cut = words(texts)
    data, _ = text_bytes(texts)
    keys = [cut.key]
    for length in BEGINNINGS:
        keys.append(mixed(span_keys(data, cut.start, np.minimum(cut.start + length, cut.end)) + np.uint64(length)))
    return np.tile(cut.text, len(keys)), (np.concatenate(keys) % np.uint64(FEATURES)).astype(np.int64)


class Linear:
    """A logistic model on the most telling features and some dense columns."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, dense: np.ndarray, labels: np.ndarray):
        """``rows, ids`` are distinct pairs of row and feature; ``dense`` has a line per row."""
        n, positive = len(labels), labels.sum()
        hits = np.bincount(ids[labels[rows] > 0], minlength=FEATURES)
        seen = np.bincount(ids, minlength=FEATURES)
        expected = seen * positive / n
        telling = np.abs(hits - expected) / np.sqrt(expected * (1 - positive / n) + 1)
        self.used = np.sort(np.argsort(-telling, kind="stable")[:USED])
        place = np.full(FEATURES, -1)
        place[self.used] = np.arange(len(self.used))
        known = place[ids] >= 0
        inputs = np.zeros((n, len(self.used) + dense.shape[1]), np.float32)
        inputs[rows[known], place[ids[known]]] = 1
        inputs[:, len(self.used):] = dense
        self.bias = float(np.log((positive + 0.5) / (n - positive + 0.5)))
        self.weights = np.zeros(inputs.shape[1], np.float32)
        spread = np.full(inputs.shape[1], 1e-8, np.float32)
        for _ in range(ROUNDS):
            error = _probability(inputs @ self.weights + self.bias) - labels
            slope = inputs.T @ error.astype(np.float32) / n + PENALTY * self.weights
            spread += slope ** 2
            self.weights -= 0.3 * slope / np.sqrt(spread)
            self.bias -= 0.5 * float(error.mean())

    def probability(self, rows: np.ndarray, ids: np.ndarray, dense: np.ndarray) -> np.ndarray:
        table = np.zeros(FEATURES, np.float32)
        table[self.used] = self.weights[:len(self.used)]
        weighty = table[ids] != 0
        pairs = np.unique(rows[weighty] * FEATURES + ids[weighty])
        sums = np.bincount(pairs // FEATURES, table[pairs % FEATURES], minlength=len(dense))
        return _probability(sums + dense @ self.weights[len(self.used):] + self.bias)


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _log_odds(probability: np.ndarray) -> np.ndarray:
    probability = np.clip(probability, 1e-4, 1 - 1e-4)
    return np.log(probability / (1 - probability))


def learn_chain(texts: pa.Array, labels: np.ndarray) -> list[Linear]:
    """A model per column of ``labels``, each fed with the columns before it."""
    rows, ids = features(texts)
    rows, ids = np.divmod(np.unique(rows * FEATURES + ids), FEATURES)
    n, chain = len(labels), []
    fold = np.arange(n) % FOLDS
    dense = np.zeros((n, 0))
    for column in range(labels.shape[1]):
        target = labels[:, column]
        chain.append(Linear(rows, ids, dense, target))
        if column + 1 < labels.shape[1]:
            out_of_fold = np.zeros(n)
            for part in range(FOLDS):
                learned = fold != part
                number = np.cumsum(learned) - 1
                inside = learned[rows]
                model = Linear(number[rows[inside]], ids[inside], dense[learned], target[learned])
                out_of_fold[~learned] = model.probability(rows, ids, dense)[~learned]
            dense = np.column_stack([dense, _log_odds(out_of_fold)])
    return chain


def learn(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """Train the chain on up to ``SAMPLE_ROWS`` labelled documents, drawn by a hash of their ids.

    ``labels`` has ``doc_id`` and a column of 0 and 1 per category, in the
    order of the chain.  Returns a row per category, with its model.
    """
    named = labels.select("doc_id", *categories).dropna()
    drawn = stored(named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS), "toxicity-sample")
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        chain = learn_chain(pa.array(rows["text"], pa.string()), rows[list(categories)].to_numpy(float))
        return pd.DataFrame({"place": range(len(chain)), "used": [m.used for m in chain],
                             "weights": [m.weights.astype(float) for m in chain], "bias": [m.bias for m in chain]})

    return sample.groupBy().applyInPandas(train, "place int, used array<long>, weights array<double>, bias double")


def predict(docs: DataFrame, models: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """``doc_id`` and a probability per category, for every document."""
    rows = models.orderBy("place").collect()
    if not rows:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(name) for name in categories))
    chain = []
    for row in rows:
        model = Linear.__new__(Linear)
        model.used, model.weights, model.bias = np.array(row.used), np.array(row.weights), row.bias
        chain.append(model)
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                pairs = features(chunk.column("text"))
                dense, found = np.zeros((chunk.num_rows, 0)), []
                for model in sent.value:
                    found.append(model.probability(*pairs, dense))
                    dense = np.column_stack([dense, _log_odds(found[-1])])
                yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), *map(pa.array, found)],
                                                 names=["doc_id", *categories])

    plain = docs.select("doc_id", "text")
    schema = StructType([plain.schema["doc_id"], *(StructField(name, DoubleType()) for name in categories)])
    return plain.mapInArrow(score, schema)
