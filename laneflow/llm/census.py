"""Totals of 64-bit keys over all blocks of a table, answered block by block.

Tables of keys grow with the corpus and are never held in one place.  A block
(some megabytes of text) asks for its distinct keys, sorted and dealt out to
buckets by value.  A bucket adds up the counts of all blocks and answers each
one in the order in which it asked, so that answers need no keys.  A key that
is frequent everywhere costs one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

REQUESTS = "bucket int, block string, keys binary, counts binary"
ANSWERS = "block string, bucket int, counts binary, distinct long"

_TYPES = {"string": pa.string(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary(), "long": pa.int64(),
          "int": pa.int32()}


def packed(values: np.ndarray) -> bytes:
    """Compress integers byte by byte, so that high bytes that are mostly 0 take no room."""
    if not len(values):
        return b""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    if not data:
        return np.zeros(0, dtype)
    n, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(dtype).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Compress sorted keys by their distances."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def batch(rows: list[list], schema: str) -> pa.RecordBatch:
    """Rows of Python values as an Arrow batch with the columns of ``schema``."""
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[kind]) for c, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def _bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted keys."""
    edges = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def requests(block: str, keys: np.ndarray, counts: np.ndarray, buckets: int, first: int = 0) -> list[list]:
    """Rows of ``REQUESTS`` for sorted distinct keys; buckets are numbered from ``first``."""
    at = _bounds(keys, buckets)
    return [[first + i, block, packed_keys(keys[a:b]), packed(counts[a:b].astype(np.uint32))]
            for i, (a, b) in enumerate(zip(at, at[1:])) if a < b]


def _answer(bucket: pa.Table) -> pa.Table:
    rows = bucket.to_pydict()
    asked = [unpacked_keys(keys) for keys in rows["keys"]]
    distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.concatenate([unpacked(counts, np.uint32) for counts in rows["counts"]])
    total = np.bincount(place, counts, len(distinct)).astype(np.uint64)
    answers = np.split(total[place], np.cumsum([len(keys) for keys in asked])[:-1])
    known = [int((total > 0).sum())] + [0] * (len(asked) - 1)
    return pa.Table.from_batches([batch([[block, rows["bucket"][0], packed(answer), n]
                                         for block, answer, n in zip(rows["block"], answers, known)], ANSWERS)])


def answers(asked: DataFrame) -> DataFrame:
    """Rows of ``ANSWERS``; ``distinct`` adds up to the number of keys with a count."""
    return asked.groupBy("bucket").applyInArrow(_answer, ANSWERS)


def totals(keys: np.ndarray, answered: list[dict], buckets: int, first: int = 0) -> np.ndarray:
    """The total count of each key that a block asked for."""
    at, result = _bounds(keys, buckets), np.zeros(len(keys), np.int64)
    for answer in answered:
        if 0 <= (i := answer["bucket"] - first) < buckets:
            result[at[i]:at[i + 1]] = unpacked(answer["counts"], np.uint64)
    return result
