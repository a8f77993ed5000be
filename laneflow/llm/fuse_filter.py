"""Binary fuse filters: static sets of 64-bit keys in about 9 bits a key.

A key of the set is always found.  Another key is found by chance once in 256.
Each key owns three slots in neighbouring segments of a table of bytes, whose
values combine to its fingerprint.
"""

from __future__ import annotations

import struct

import numpy as np

from laneflow.llm.words import mixed

_HEADER = struct.Struct("<QII")


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of every key, as columns, and its fingerprint."""
    hashes = mixed(keys ^ np.uint64(seed))
    first = ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    again = mixed(hashes)
    places = [(again >> np.uint64(20 * i)).astype(np.int64) & (segment - 1) for i in range(3)]
    slots = np.stack([(first + i) * segment + place for i, place in enumerate(places)], axis=1)
    return slots, (hashes & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter of ``keys`` (unsigned 64-bit integers; repeated keys count once)."""
    keys = np.unique(keys)
    n = len(keys)
    segment = 1 << max(2, min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 4)))
    segments = max(1, int(np.ceil(n * factor / segment)))
    for seed in range(1, 1000):
        slots, prints = _slots(keys, seed, segment, segments)
        order = _peel(slots, (segments + 2) * segment)
        if order is not None:
            table = np.zeros((segments + 2) * segment, np.uint8)
            for rows, own in reversed(order):
                table[own] = 0
                table[own] = prints[rows] ^ np.bitwise_xor.reduce(table[slots[rows]], axis=1)
            return _HEADER.pack(seed, segment, segments) + table.tobytes()
    raise RuntimeError("no filter could be built")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of keys that are alone in a slot once earlier rounds are gone; None if some never are."""
    count = np.bincount(slots.ravel(), minlength=size)
    held = np.zeros(size, np.int64)
    rows = np.arange(len(slots))
    for i in range(3):
        np.bitwise_xor.at(held, slots[:, i], rows)
    order, left, single = [], len(slots), np.flatnonzero(count == 1)
    while len(single):
        rows, at = np.unique(held[single], return_index=True)
        order.append((rows, single[at]))
        left -= len(rows)
        touched = slots[rows]
        np.subtract.at(count, touched.ravel(), 1)
        np.bitwise_xor.at(held, touched.ravel(), np.repeat(rows, 3))
        touched = np.unique(touched)
        single = touched[count[touched] == 1]
    return None if left else order


def contains(filter_: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the filter has it."""
    seed, segment, segments = _HEADER.unpack_from(filter_)
    table = np.frombuffer(filter_, np.uint8, offset=_HEADER.size)
    slots, prints = _slots(keys, seed, segment, segments)
    return np.bitwise_xor.reduce(table[slots], axis=1) == prints
