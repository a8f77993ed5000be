"""Draw the documents that resemble a target best: importance resampling over hashed n-grams.

Texts become n-grams of words, and n-grams fall into buckets by their CRC-32.
A bucket that is more frequent in the target than in the corpus gains, and a
document weighs the average gain of its n-grams.  Gumbel noise, fixed by a
seed and the document's id, turns the highest scores into a weighted draw
without replacement.

To find n-grams, everything between words becomes one space, and a pattern
bounded by spaces is searched for with overlapping matches: its spans are the
n-grams.

Null and empty texts have no n-grams and weigh 0.  Repeated rows are documents
of their own with equal scores.  A missing id has the noise of an empty id and
comes last among equal scores.  Without any target text or document, all gains
are those of smoothed empty counts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from laneflow.llm.tables import ranked, stored
from laneflow.llm.words import text_chunks

SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONGEST = 1
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024


def ngram_patterns(longest: int) -> list[regex.Pattern]:
    """One pattern for each number of words from 1 to ``longest``."""
    return [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % more) for more in range(longest)]


def spaced_words(text: str | None) -> bytes:
    """The words of a text in UTF-8 with one space between them and A-Z in lower case."""
    return SEPARATORS.sub(b" ", (text or "").encode().lower()).strip(b" ")


def ngrams(spaced: bytes, patterns: list[regex.Pattern]) -> Iterator[bytes]:
    """All n-grams of words with one space between them, repeats included."""
    for pattern in patterns:
        for found in pattern.finditer(spaced, overlapped=True):
            yield spaced[found.start():found.end()]


def hashed(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """The columns of ``docs`` but the text, with ``words`` and the bucket of every n-gram, ``hashes``."""
    patterns = ngram_patterns(longest)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                words, hashes = [], []
                for text in chunk.column("text").to_pylist():
                    spaced = spaced_words(text)
                    found = np.fromiter(map(zlib.crc32, ngrams(spaced, patterns)), np.uint32) % np.uint32(buckets)
                    hashes.append(found.astype("<u4").tobytes())
                    words.append(spaced.count(b" ") + 1 if spaced else 0)
                kept = [chunk.column(i) for i, name in enumerate(chunk.schema.names) if name != "text"]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(words, pa.int64()), pa.array(hashes, pa.binary())],
                                                 names=schema.names)

    schema = StructType([*(field for field in docs.schema if field.name != "text"),
                         StructField("words", LongType()), StructField("hashes", BinaryType())])
    return docs.mapInArrow(scan, schema)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of a table made by ``hashed`` fall into each bucket.

    Every task adds up its own rows first; only ``buckets`` numbers reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for hashes in batch.column("hashes"):
                total += np.bincount(np.frombuffer(hashes.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    parts = texts.select("hashes").mapInArrow(count, "bucket long, n long")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's smoothed share in the target over that in the corpus."""
    buckets = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + buckets, int(target.sum()) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(texts: DataFrame, gain: np.ndarray) -> DataFrame:
    """Replace ``hashes`` by ``n_features``, their number, and ``weight``, their average gain rounded down."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(hashes.as_buffer(), "<u4") for hashes in batch.column("hashes")]
            size = np.array([len(f) for f in found], np.int64)
            total = np.array([gain[f].sum() for f in found], np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(size),
                                              pa.array(total // np.maximum(size, 1))], names=schema.names)

    kept = texts.select(*(name for name in texts.columns if name != "hashes"), "hashes")
    schema = StructType([*kept.schema.fields[:-1], StructField("n_features", LongType()),
                         StructField("weight", LongType())])
    return kept.mapInArrow(weigh, schema)


def noise(key, seed: int = SEED) -> F.Column:
    """A thousand times a Gumbel variable, rounded down; the same for equal keys."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST,
             buckets: int = BUCKETS, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document with its score and, if drawn, its rank.

    ``docs`` has ``doc_id, text``; ``target`` has ``text``.  Of the documents
    with ``least_words`` words or more, ``percent`` in a hundred are drawn.
    Returns ``doc_id, n_features, weight, score, rank``; others have no rank.
    """
    corpus = stored(hashed(docs.select("doc_id", "text"), longest, buckets), "resampling-hashes")
    gain = gains(bucket_counts(corpus, buckets), bucket_counts(hashed(target.select("text"), longest, buckets), buckets))
    scores = stored(weighed(corpus, gain).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)),
                    "resampling-scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    placed = ranked(scores.where(F.col("words") >= least_words).select(columns),
                    F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = F.col("rank") <= F.floor(F.col("total") * percent / 100)
    others = scores.where(F.col("words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return placed.select(*columns, F.when(drawn, F.col("rank")).alias("rank")).unionByName(others)
