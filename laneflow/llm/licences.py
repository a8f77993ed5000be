"""Find licence texts and notices inside documents.

Texts and licence templates are normalised to lower-case words without
punctuation and compared by the Dice coefficient of their sets of word bigrams.
A template is compared with every passage of its own length, cut to the first
and last bigram that it shares.  Before that, its size rules it
out: a passage with ``h`` shared bigrams can reach at most ``2h / (h + size)``.

Notices differ from those of other versions in a number only.  So a template of
at most ``NOTICE_WORDS`` words also needs all its pairs with a number, and that
with the name in a line for machines (``SPDX-License-Identifier``).

A text has every passage that reaches ``LEAST_DICE``.  Of overlapping ones, that
counts which shares most bigrams with its template beyond those that only one of
both has; so a whole licence counts before a notice inside it.  Null and empty texts
have none.  Every row is searched by itself, as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from laneflow.llm.words import IS_WORD, mixed, text_chunks, words

LEAST_DICE = 0.8
NOTICE_WORDS = 60

#: GNU licences by SPDX identifier: name and version.
_GNU = {
    "GPL-1.0": ("General Public License", "1"), "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"), "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _notices() -> dict[str, list[str]]:
    """Lines by which works refer to their licence."""
    notices = {
        "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
        "Apache-2.0": [
            "Licensed under the Apache License, Version 2.0.",
            "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
            "compliance with the License. You may obtain a copy of the License at"],
        "Apache-1.0": ["Licensed under the Apache License, Version 1.0."],
        "Apache-1.1": ["Licensed under the Apache License, Version 1.1."],
        "MPL-1.1": ["Licensed under the Mozilla Public License, Version 1.1.", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
                    "\"License\"); you may not use this file except in compliance with the License."],
        "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0.",
                    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
        "CC0-1.0": ["Licensed under CC0 1.0.",
                    "This work is licensed under a Creative Commons CC0 1.0 Universal License."],
    }
    for version in ("1.1", "1.2", "1.3"):
        notices[f"GFDL-{version}"] = [
            f"This work is licensed under the GNU Free Documentation License, version {version}.",
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            f"Documentation License, Version {version} or any later version published by the Free Software Foundation"]
    for version in ("1.0", "2.0"):
        notices[f"EPL-{version}"] = [
            "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            f"License v{version}", f"Licensed under the Eclipse Public License, version {version}."]
    for licence, (name, version) in _GNU.items():
        notices[licence] = [
            f"This work is licensed under the GNU {name}, version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} as published by the Free Software Foundation, either version {version} of the License, or (at "
            "your option) any later version."]
    for short, name in _CREATIVE_COMMONS.items():
        for version, kind in _CC_VERSIONS.items():
            notices[f"CC-{short}-{version}"] = [
                f"Licensed under CC {short} {version}.",
                f"This work is licensed under a Creative Commons {name} {version} {kind} License."]
    return notices


def _templates() -> dict[str, tuple[str, ...]]:
    """Notices, followed by the whole text where the folder ``licence_texts`` has it."""
    known = _notices()
    files = {file.name.removesuffix(".txt"): file for file in (resources.files(__package__) / "licence_texts").iterdir()}
    for licence in sorted(known.keys() | files.keys()):
        texts = known.setdefault(licence, [])
        texts.append(f"SPDX-License-Identifier: {licence}")
        if licence in files:
            texts.append(files[licence].read_text("utf-8"))
    return {licence: tuple(texts) for licence, texts in known.items()}


#: Licence notices and whole texts, by SPDX identifier.
TEMPLATES = _templates()

_LETTERS = IS_WORD.copy()
_LETTERS[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = False


def _bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all pairs of neighbouring words and the texts that they are in."""
    cut = words(texts, _LETTERS)
    pairs = mixed(cut.key[:-1] * np.uint64(3) + cut.key[1:])
    inside = cut.text[:-1] == cut.text[1:]
    return np.where(inside, pairs, np.uint64(0)), cut.text[:-1]


def _decisive(text: str) -> np.ndarray:
    """The keys of the pairs that tell a notice from those of other licences and versions."""
    cut, data = words(pa.array([text]), _LETTERS), text.encode()
    if len(cut.key) > NOTICE_WORDS:
        return np.zeros(0, np.uint64)
    named = [data[a:b].lower() for a, b in zip(cut.start, cut.end)]
    decisive = [first == b"identifier" or any(chr(c).isdigit() for c in first + second)
                for first, second in zip(named, named[1:])]
    return _bigrams(pa.array([text]))[0][np.array(decisive, bool)]


def _distinct(begin: np.ndarray, end: np.ndarray, places: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """How many different pairs each span has at ``places``; ``earlier`` is where the same pair came last.

    Neither ``begin`` nor ``end`` ever falls, so a place is the first of its
    pair in a run of neighbouring spans.
    """
    first = np.maximum(np.searchsorted(begin, earlier, "right"), np.searchsorted(end, places, "right"))
    until = np.searchsorted(begin, places, "right")
    inside = first < until
    n = len(begin) + 1
    return np.cumsum(np.bincount(first[inside], minlength=n) - np.bincount(until[inside], minlength=n))[:-1]


def _earlier(pairs: np.ndarray) -> np.ndarray:
    """For every place, where the same pair came last, or -1."""
    order = np.argsort(pairs, kind="stable")
    same = pairs[order[1:]] == pairs[order[:-1]]
    earlier = np.full(len(pairs), -1)
    earlier[order[1:][same]] = order[:-1][same]
    return earlier


class Templates:
    """All licence templates with one list of their bigrams."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        named = [(licence, _bigrams(pa.array([text]))[0]) for licence, texts in templates.items() for text in texts]
        self.licences = [licence for licence, _ in named]
        self.lengths = [len(pairs) for _, pairs in named]
        self.pairs = np.unique(np.concatenate([pairs for _, pairs in named]))
        self.has = np.zeros((len(named), len(self.pairs)), bool)
        for has, (_, pairs) in zip(self.has, named):
            has[np.searchsorted(self.pairs, pairs)] = True
        self.sizes = self.has.sum(axis=1)
        self.decisive = np.zeros_like(self.has)
        for decisive, text in zip(self.decisive, (text for texts in templates.values() for text in texts)):
            decisive[np.searchsorted(self.pairs, _decisive(text))] = True

    def passages(self, pairs: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """All passages that reach ``LEAST_DICE``: columns text, gain, begin, end, template and Dice coefficient."""
        number = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        hits = np.flatnonzero(self.pairs[number] == pairs)
        number, earlier, found = number[hits], None, [np.zeros((0, 6))]
        for template, (has, length, size, decisive) in enumerate(
                zip(self.has, self.lengths, self.sizes, self.decisive)):
            at = hits[has[number]]
            if (2 - LEAST_DICE) * len(at) < LEAST_DICE * size:
                continue
            until = np.minimum(np.searchsorted(at, at + length), np.searchsorted(owner[at], owner[at], "right"))
            shared = until - np.arange(len(at))
            possible = np.flatnonzero(2 * shared >= LEAST_DICE * (shared + size))
            if not len(possible):
                continue
            earlier = _earlier(pairs) if earlier is None else earlier
            begin, end = at[possible], at[until[possible] - 1] + 1
            shared = _distinct(begin, end, at, earlier[at])
            n = len(pairs) + 1
            covered = np.flatnonzero(np.cumsum(np.bincount(begin, minlength=n) - np.bincount(end, minlength=n)))
            every = _distinct(begin, end, covered, earlier[covered])
            dice = 2 * shared / (every + size)
            good = dice >= LEAST_DICE
            if decisive.any():
                needed = hits[decisive[number]]
                good &= _distinct(begin, end, needed, earlier[needed]) == decisive.sum()
            columns = owner[begin], 3 * shared - every - size, begin, end, np.full(len(begin), template), dice
            found.append(np.column_stack(columns)[good])
        return np.concatenate(found)


def find_in(texts: pa.Array, templates: Templates) -> list[tuple]:
    """All licences of ``texts`` as ``text, licence, dice, first_word, n_words``."""
    pairs, owner = _bigrams(texts)
    found = templates.passages(pairs, owner)
    first = np.searchsorted(owner, np.arange(len(texts)))
    taken = np.zeros(len(pairs), bool)
    kept: list[tuple] = []
    for text, _, begin, end, template, dice in found[np.lexsort((found[:, 4], found[:, 2], -found[:, 1]))].tolist():
        text, begin, end = int(text), int(begin), int(end)
        if not (taken[begin] or taken[end - 1] or taken[begin:end].any()):
            taken[begin:end] = True
            kept.append((text, templates.licences[int(template)], dice, begin - int(first[text]), end - begin + 1))
    return sorted(kept, key=lambda passage: (passage[0], passage[3]))


def licences(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES) -> DataFrame:
    """One row per licence found: ``doc_id, licence, dice`` and the words of its passage.

    ``templates`` has the notices and texts to look for by the name of their licence.
    """
    plain = docs.select("doc_id", "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                found = find_in(chunk.column("text"), known)
                rows, *columns = zip(*found) if found else [()] * 5
                types = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id").take(pa.array(rows, pa.int64())),
                     *(pa.array(column, kind) for column, kind in zip(columns, types))],
                    names=["doc_id", "licence", "dice", "first_word", "n_words"])

    schema = StructType([plain.schema["doc_id"]]).add("licence", "string").add("dice", "double")
    return plain.mapInArrow(scan, schema.add("first_word", "long").add("n_words", "long"))
