"""Language identification by cross-parsing.

For every language, a suffix automaton accepts all substrings of a sample of
its labelled text.  A new text is cut into the fewest phrases that each
language's automaton accepts, always taking the longest match.  A phrase costs
the bits that name a place in the language's sample, and a letter that the
sample lacks costs the bits that name any character, the same for all
languages: so a tiny sample is cheap only for texts made of its own words.  The
language with the lowest cost is the answer.

Texts are compared letter by letter in lower case; anything else counts as one
blank.
Long texts are cut every ``BLOCK`` letters, where a new phrase begins, so that
many blocks advance together.

A text that is null or has no letter gets ``und`` and score 0.  So does every
text if no labelled text was given.  The label ``und`` itself and labels without
any letter in their sample teach nothing.  Ties go to the first language by name.
Every row is judged by itself.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from laneflow.llm.tables import stored
from laneflow.llm.words import text_chunks

#: Bounds of the labelled sample, per language: texts drawn, and letters of those learned from.
SAMPLE_TEXTS = 200
SAMPLE_LETTERS = 40_000
#: Languages that a task holds at once; with more of them, texts are scored by one group after the other.
GROUP = 64
BLOCK = 512
UNKNOWN = "und"
#: Bits that name any character: the cost of a letter that a sample lacks.
LETTER_BITS = np.log2(0x110000)


@functools.cache
def _folded() -> np.ndarray:
    """For every code point, the lower-case letter that stands for it, or 0 for other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        character = chr(code)
        if character.isalpha():
            table[code] = ord(character.lower()[0])
    return table


def letters(text: str) -> np.ndarray:
    """Code points of the folded letters, runs of other characters as a single 0."""
    codes = _folded()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    return codes[(codes != 0) | np.append(True, codes[:-1] != 0)[:len(codes)]]


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions ``[state, symbol]`` of the automaton of all substrings; -1 where there is none."""
    arcs, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(arcs)
        arcs.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in arcs[state]:
            arcs[state][symbol] = new
            state = link[state]
        if state >= 0:
            following = arcs[state][symbol]
            if length[following] == length[state] + 1:
                link[new] = following
            else:
                clone = len(arcs)
                arcs.append(dict(arcs[following]))
                length.append(length[state] + 1)
                link.append(link[following])
                link[following] = link[new] = clone
                while state >= 0 and arcs[state].get(symbol) == following:
                    arcs[state][symbol] = clone
                    state = link[state]
        last = new
    table = np.full((len(arcs), width), -1, np.int32)
    for state, following in enumerate(arcs):
        for symbol, to in following.items():
            table[state, symbol] = to
    return table


def _learn(sample: pd.DataFrame) -> pd.DataFrame:
    """The parser of one language: its alphabet and a table of steps.

    A step leads to the next state times the width of the table, doubled, plus
    1 if a new phrase begins; every phrase leaves from state 0.  Symbol 0 is a letter that the sample lacks and
    the last one is padding, which changes nothing.
    """
    sample = sample.sort_values("rank")
    texts = [np.append(letters(text), 0) for text in sample["text"]]
    sizes, total, chosen = [len(text) for text in texts], 0, []
    for text, size in zip(texts, sizes):
        if total + size <= SAMPLE_LETTERS:
            chosen.append(text)
            total += size
    codes = np.concatenate(chosen or [texts[int(np.argmin(sizes))]])
    alphabet, symbols = np.unique(codes, return_inverse=True)
    width = len(alphabet) + 2
    table = suffix_automaton((symbols + 1).tolist(), width)
    fresh = table < 0
    fresh[0] = True
    steps = np.where(fresh, np.maximum(table[0], 0), table) * (2 * width) + fresh
    steps[:, -1] = np.arange(len(steps)) * (2 * width)
    return pd.DataFrame({"lang": sample["lang"][:1], "letters": len(codes),
                         "alphabet": [alphabet.astype(np.uint32).tobytes()],
                         "steps": [zlib.compress(steps.astype(np.int32).tobytes(), 1)]})


def learn(labelled: DataFrame) -> DataFrame:
    """A parser per language from rows ``doc_id, text, lang``.

    Draws ``SAMPLE_TEXTS`` texts per language by a hash of their ids, before any
    text is read, and learns in that order from all that fit into
    ``SAMPLE_LETTERS`` letters together.  Texts are learned from whole; if none
    fits, the shortest one is taken.
    """
    labelled = labelled.where((F.col("lang") != UNKNOWN) & F.col("text").isNotNull())
    named = labelled.select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = (named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SAMPLE_TEXTS)
             .select("doc_id", "rank"))
    texts = labelled.select("doc_id", "lang", "text")
    sample = texts.join(stored(drawn, "language-sample"), "doc_id")
    parsers = sample.groupBy("lang").applyInPandas(_learn, "lang string, letters int, alphabet binary, steps binary")
    return parsers.where(F.octet_length("alphabet") > 4)  # more than the blank, which is in every alphabet


class _Parser:
    def __init__(self, lang: str, letters: int, alphabet: bytes, steps: bytes):
        self.lang = lang
        self.bits = np.log2(max(letters, 2))
        self.symbol = np.zeros(0x110000, np.uint8 if len(alphabet) < 4 * 250 else np.uint16)
        known = np.frombuffer(alphabet, np.uint32)
        self.symbol[known] = np.arange(1, len(known) + 1)
        self.padding = len(known) + 1
        self.steps = np.frombuffer(zlib.decompress(steps), np.int32)

    def phrases(self, blocks: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each block needs, and how many of them are letters that the sample lacks.

        ``blocks`` has a column per block.
        """
        symbols = self.symbol[blocks]
        symbols[np.arange(len(blocks))[:, None] >= lengths] = self.padding
        state = np.zeros(blocks.shape[1], np.int32)
        count = np.zeros(blocks.shape[1], np.int64)
        for row in symbols:
            step = self.steps[(state >> 1) + row]
            count += step & 1
            state = step & -2
        return count, np.count_nonzero(symbols == 0, axis=0)

    def cost(self, blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Bits that each block costs."""
        count, lacking = self.phrases(blocks, lengths)
        return (count - lacking) * self.bits + lacking * LETTER_BITS


def _cut(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts in blocks (a column each), their lengths and texts, and which texts have a letter."""
    codes = [letters(text or "") for text in texts]
    sizes = np.array([len(c) for c in codes])
    blocks_of = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks_of)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(blocks_of) - blocks_of, blocks_of)
    lengths = np.minimum(sizes[owner] - part * BLOCK, BLOCK)
    inside = np.arange(BLOCK) < lengths[:, None]
    blocks = np.zeros((len(owner), BLOCK), np.uint32)
    blocks[inside] = np.concatenate(codes) if codes else []
    return np.ascontiguousarray(blocks.T), lengths, owner, np.array([bool(c.any()) for c in codes])


def _compare(texts: list[str | None], names: list[str | None], costs: np.ndarray,
             parsers: list[_Parser]) -> tuple[list[str | None], np.ndarray]:
    """The best language so far and the two lowest costs (a row per text), with ``parsers`` taken into account."""
    blocks, lengths, owner, has_letter = _cut(texts)
    new = [np.bincount(owner, parser.cost(blocks, lengths), len(texts)) for parser in parsers]
    every = np.vstack([costs.T[:1], *new, costs.T[1:]])
    best = every[:-1].argmin(axis=0)
    names = [(parsers[i - 1].lang if i else name) if known else None for i, name, known in zip(best, names, has_letter)]
    return names, np.partition(every, 1, axis=0)[:2].T


def _compared(docs: DataFrame, parsers: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and the costs in ``score`` brought up to date by one group of parsers."""
    model = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in parsers.orderBy("lang").collect()])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [_Parser(*row) for row in model.value]
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                costs = np.array(chunk.column("score").to_pylist(), float).reshape(-1, 2)
                names, costs = _compare(chunk.column("text").to_pylist(), chunk.column("lang_pred").to_pylist(), costs,
                                        own)
                columns = [*chunk.columns[:-2], pa.array(names, pa.string()),
                           pa.array(costs.tolist(), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=chunk.schema.names)

    return docs.mapInArrow(compare, docs.schema)


def identify(docs: DataFrame, parsers: DataFrame) -> DataFrame:
    """All columns of ``docs`` but those named so, with ``lang_pred`` and ``score``.

    The score is the share of the cost saved against the second-best language.
    The parsers are sent to every task in groups of ``GROUP``, which together
    with ``SAMPLE_LETTERS`` bounds their size; between groups the texts are
    stored with their two lowest costs.
    """
    parsers = stored(parsers, "language-parsers")
    languages = [row.lang for row in parsers.select("lang").orderBy("lang").collect()]
    nothing = F.lit(float("inf"))
    found = docs.drop("lang_pred", "score").select(
        "*", F.lit(None).cast("string").alias("lang_pred"), F.array(nothing, nothing).alias("score"))
    for first in range(0, len(languages), GROUP):
        if first:
            found = stored(found, "texts-compared")
        found = _compared(found, parsers.where(F.col("lang").isin(languages[first:first + GROUP])))
    lowest, second = F.col("score")[0], F.col("score")[1]
    score = F.when(F.col("lang_pred").isNull(), 0.0).otherwise(1 - lowest / F.greatest(second, F.lit(1e-9)))
    return found.withColumn("score", score).withColumn("lang_pred", F.coalesce("lang_pred", F.lit(UNKNOWN)))
