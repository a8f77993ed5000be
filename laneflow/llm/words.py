"""Words of whole texts and their 64-bit keys, for many texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All six are single bytes in UTF-8, so words are
cut straight from the bytes of an Arrow string column.  Keys ignore the case of
A-Z and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
CHUNK_BYTES = 1 << 19

IS_WORD = np.ones(256, bool)
IS_WORD[list(BLANKS.encode())] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the finaliser of SplitMix64)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


_BYTE_KEYS = mixed(_LOWER.astype(np.uint64) * np.uint64(0xD1342543DE82EF95) + np.uint64(1))


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` modulo 2**64."""
    if base not in _powers or len(_powers[base]) <= n:
        factors = np.full(max(n, CHUNK_BYTES) + 1, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base]


class Words(NamedTuple):
    """Words of a run of texts: those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins, with the end last; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A key for each span of ``data``, equal for spans with the same bytes but for the case of A-Z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _powers_of(_BASE, len(data))[:len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * _powers_of(_BASE_INVERSE, len(data))[start]
                 + (end - start).astype(np.uint64))


def words(texts: pa.Array, is_word: np.ndarray = IS_WORD) -> Words:
    """Cut all texts into words and give each word its key.

    ``is_word`` says for every byte whether it belongs to words.
    """
    data, begins = text_bytes(texts)
    inside = is_word[data]
    joined = inside[1:] & inside[:-1]
    edges = begins[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    joined[edges - 1] = False
    start = np.flatnonzero(inside & ~np.concatenate(([False], joined))[:len(data)])
    end = np.flatnonzero(inside & ~np.concatenate((joined, [False]))[:len(data)]) + 1
    key = span_keys(data, start, end)
    first = np.searchsorted(start, begins)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(first, text, start, end, key)


def text_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``limit`` bytes of text each; a text is never cut."""
    _, begins = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        until = int(np.searchsorted(begins, begins[row] + limit, "right")) - 1
        until = min(max(until, row + 1), batch.num_rows)
        yield batch.slice(row, until - row)
        row = until


def whole_text(text: Column | str) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Number of words as a long, 0 for null."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def without_blanks(text: Column | str) -> Column:
    """The text without any blank character."""
    out = whole_text(text)
    for blank in BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out
