"""Score texts with a weighted backoff automaton learned from the whole corpus.

States of the automaton are contexts, runs of up to ``ORDER - 1`` words seen in
training.  A word that followed the context in training is an arc of its own.
For any other, a failure arc leads to the context without its first word, at
last to the empty one, which knows every word.  A text is read from left to
right in one pass that carries the state, the longest known context, and adds
up the weights of the arcs it takes.

The weights are those of a hierarchical Dirichlet model: with ``c`` for
training counts and ``shorter`` for the context without its first word,

    P(word | context) = (c(context word) + S * P(word | shorter)) / (c(context) + S)

so the failure arc weighs ``S / (c(context) + S)``.  ``S`` is the strength for
contexts of that length.  In the empty context, half a count of every known
word is set aside for unknown ones.  A text ends with one end token, which
counts as a word.

The automaton grows with the corpus and is never held in one place.  Texts are
kept in blocks of words.  Every block asks for the training counts of its
distinct runs of words (see ``census``).  So it receives just the states and
arcs that its texts can reach, and builds its part of the automaton from them.

A null text counts as empty: it is only the end token.  Every row is scored by
itself and repeated rows count in training as often as they occur.  Without
training rows all words are unknown.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneflow.llm.census import REQUESTS, answers, batch, packed, packed_keys, requests, totals, unpacked, unpacked_keys
from laneflow.llm.tables import stored
from laneflow.llm.words import mixed, text_chunks, words

#: Strengths for contexts of one word, two words and so on.
STRENGTHS = (200.0, 5.0)
#: Words in the longest runs that are counted.
ORDER = len(STRENGTHS) + 1
#: Long texts are read in pieces of so many words side by side.
PIECE_WORDS = 1024
#: Runs of words are told apart by the upper 48 bits of their keys, which take less room.
RUN_BITS = np.uint64(0xFFFFFFFFFFFF0000)
BLOCK_WORDS = 1_000_000
BUCKET_WORDS = 2_000_000
END, START = np.uint64(1), np.uint64(2)

BLOCKS = ("block string, doc_ids array<long>, learned binary, lengths binary, keys binary, codes binary, "
          "n_words long, n_learned long")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every text's start, words and end, and their number per text."""
    cut = words(texts)
    keys = np.insert(cut.key, cut.first[1:], END)
    first = cut.first[:-1] + np.arange(len(texts))
    return np.insert(keys, first, START), np.diff(cut.first) + 2


def _block(ids: list, learned: list[bool], parts: list[tuple[np.ndarray, np.ndarray]]) -> list:
    keys, codes = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    lengths = np.concatenate([p[1] for p in parts])
    learned = np.array(learned, np.uint8)
    content = [packed(learned), packed(lengths.astype(np.uint32)), packed_keys(keys), packed(codes.astype(np.uint32))]
    name = hashlib.sha256(b"".join([str(ids).encode(), *content])).hexdigest()
    return [name, ids, *content, len(codes), int((learned * (lengths - 1)).sum())]


def _to_blocks(block_words: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, learned, parts, size = [], [], [], 0
        for rows in batches:
            for chunk in text_chunks(rows, "text"):
                ids += chunk.column("doc_id").to_pylist()
                learned += chunk.column("learned").to_pylist()
                parts.append(_tokens(chunk.column("text")))
                size += len(parts[-1][0])
                if size >= block_words:
                    yield batch([_block(ids, learned, parts)], BLOCKS)
                    ids, learned, parts, size = [], [], [], 0
        if ids:
            yield batch([_block(ids, learned, parts)], BLOCKS)

    return gather


class _Runs:
    """The distinct runs of ``length`` words of a block; ``of[i]`` is the one that ends at word ``i``, or -1."""

    def __init__(self, keys: np.ndarray, inside: np.ndarray, length: int):
        self.length, self.ends = length, np.flatnonzero(inside)
        self.keys, self.sample, found = np.unique(keys[self.ends], return_index=True, return_inverse=True)
        self.sample = self.ends[self.sample]
        self.of = np.full(len(keys), -1)
        self.of[self.ends] = found


class _Block:
    """The words of a block as ``codes`` into ``keys``."""

    def __init__(self, row: dict):
        self.keys = unpacked_keys(row["keys"])
        self.codes = unpacked(row["codes"], np.uint32).astype(np.int64)
        self.lengths = unpacked(row["lengths"], np.uint32).astype(np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.learned = unpacked(row["learned"], np.uint8).astype(bool)[self.text]

    def runs(self) -> Iterator[_Runs]:
        """Runs of two words, three words and so on."""
        word = self.keys[self.codes]
        key, place = word, np.arange(len(word)) - self.first[self.text]
        for length in range(2, ORDER + 1):
            key = mixed(np.roll(key, 1) * np.uint64(3) + mixed(word))
            yield _Runs(key & RUN_BITS, place >= length - 1, length)


def _ask(buckets: int):
    """Requests for the training counts of all words, then of all longer runs."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                block = _Block(row)
                counts = np.bincount(block.codes[block.learned], minlength=len(block.keys))
                yield batch(requests(row["block"], block.keys, counts, buckets), REQUESTS)
                for runs in block.runs():
                    learned = runs.of[runs.ends[block.learned[runs.ends]]]
                    counts = np.bincount(learned, minlength=len(runs.keys))
                    first = (runs.length - 1) * buckets
                    yield batch(requests(row["block"], runs.keys, counts, buckets, first), REQUESTS)

    return ask


class Automaton:
    """States and arcs for the texts of one block; weights are natural logarithms.

    State 0 is the empty context.  Arcs are sorted by ``state * words + word``.
    """

    def __init__(self, codes: np.ndarray, alone: np.ndarray, counts: np.ndarray,
                 longer: list[tuple[_Runs, np.ndarray]]):
        """``alone`` has each word's probability in the empty context, ``counts`` its training count."""
        self.words = len(alone)
        states = np.where(counts > 0, np.arange(1, self.words + 1), 0)
        arcs, targets, weights = [np.arange(self.words)], [states], [np.log(alone)]
        self.shorter, self.failure = [np.zeros(self.words + 1, int)], [np.append(0, -np.log1p(counts / STRENGTHS[0]))]
        # State, training count and probability of the run that ends at each word, one word shorter than the next.
        state, count, chance = states[codes], counts[codes], alone[codes]
        n_states = self.words + 1
        for runs, seen in longer:
            strength = STRENGTHS[runs.length - 2]
            known = np.flatnonzero(seen)
            at, seen_here = runs.sample[known], seen[known]
            found = (seen_here + strength * chance[at]) / (count[at - 1] + strength)
            arcs.append(state[at - 1] * self.words + codes[at])
            weights.append(np.log(found))
            if runs.length == ORDER:
                targets.append(state[at])
                break
            own = n_states + np.arange(len(known))
            n_states += len(known)
            targets.append(own)
            self.shorter.append(state[at])
            self.failure.append(-np.log1p(seen_here / STRENGTHS[runs.length - 1]))
            by_run = np.zeros((3, len(seen) + 1))  # the last column is for words that end no such run
            by_run[:, known] = own, seen_here, found
            state, count, chance = by_run[0, runs.of].astype(int), by_run[1, runs.of], by_run[2, runs.of]
        order = np.argsort(arcs := np.concatenate(arcs))
        self.arcs, self.targets, self.weights = arcs[order], np.concatenate(targets)[order], np.concatenate(weights)[order]
        self.shorter, self.failure = np.concatenate(self.shorter), np.concatenate(self.failure)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word from each state: the next states and the weights of the arcs taken."""
        state, weight = state.copy(), np.zeros(len(state))
        arc = np.searchsorted(self.arcs, state * self.words + word)
        failed = np.flatnonzero(self.arcs[np.minimum(arc, len(self.arcs) - 1)] != state * self.words + word)
        while len(failed):
            weight[failed] += self.failure[state[failed]]
            state[failed] = self.shorter[state[failed]]
            wanted = state[failed] * self.words + word[failed]
            arc[failed] = np.searchsorted(self.arcs, wanted)
            failed = failed[self.arcs[np.minimum(arc[failed], len(self.arcs) - 1)] != wanted]
        return self.targets[arc], weight + self.weights[arc]

    def read(self, codes: np.ndarray, first: np.ndarray, lengths: np.ndarray, piece_words: int) -> np.ndarray:
        """The weight of each text, whose words after its start are read from left to right.

        Pieces of long texts are read side by side.  Each begins with the last
        words of the piece before, which lead to the same state and count there.
        """
        pieces = -(-(lengths - 1) // piece_words)
        text = np.repeat(np.arange(len(lengths)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        counted = first[text] + 1 + nth * piece_words
        until = np.minimum(counted + piece_words, first[text] + lengths[text])
        begin = np.maximum(counted - ORDER + 1, first[text])
        longest = np.argsort(begin - until, kind="stable")
        text, counted, until, begin = text[longest], counted[longest], until[longest], begin[longest]
        state, total = np.zeros(len(text), int), np.zeros(len(text))
        left = np.searchsorted(begin - until, -np.arange((until - begin).max(initial=0)), "left")
        for i, n in enumerate(left):
            at = begin[:n] + i
            state[:n], weight = self.step(state[:n], codes[at])
            total[:n] += np.where(at >= counted[:n], weight, 0)
        return np.bincount(text, total, len(lengths))


def _score(row: dict, answered: list[dict], buckets: int, known_words: int, tokens: int,
           piece_words: int) -> dict[str, np.ndarray]:
    """Build the automaton for a block and read all its texts."""
    block = _Block(row)
    counts = totals(block.keys, answered, buckets)
    alone = np.where(counts > 0, counts - 0.5, max(0.5 * known_words, 0.5)) / max(tokens, 1)
    longer = [(runs, totals(runs.keys, answered, buckets, (runs.length - 1) * buckets)) for runs in block.runs()]
    automaton = Automaton(block.codes, alone, counts, longer)
    score = automaton.read(block.codes, block.first, block.lengths, piece_words)

    scored = np.ones(len(block.codes), bool)
    scored[block.first] = False
    text, n, count = block.text[scored], len(block.lengths), counts[block.codes[scored]]
    base = np.log10((count + 0.1) / (tokens + 0.1 * (known_words + 1)))
    return {"n_tokens": block.lengths - 1, "n_known": np.bincount(text, count > 0, n).astype(np.int64),
            "train_tokens": np.full(n, tokens), "base_score": np.bincount(text, base, n),
            "score": score / np.log(10)}


def scores(docs: DataFrame, learned: Column, block_words: int = BLOCK_WORDS,
           bucket_words: int = BUCKET_WORDS, piece_words: int = PIECE_WORDS) -> DataFrame:
    """Score every document; those with ``learned`` true are trained on.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, the
    scores as log10 probabilities.  The base score is that of single words with
    a tenth of a count added to each and to one unknown word.
    """
    chosen = docs.select("doc_id", F.coalesce(learned, F.lit(False)).alias("learned"), "text")
    blocks = stored(chosen.mapInArrow(_to_blocks(block_words), BLOCKS), "word-blocks")
    buckets = int((blocks.agg(F.sum("n_words")).first()[0] or 0) // bucket_words) + 1
    answered = stored(answers(blocks.mapInArrow(_ask(buckets), REQUESTS)), "word-answers")
    tokens = int(blocks.agg(F.sum("n_learned")).first()[0] or 0)
    distinct = int(answered.where(F.col("bucket") < buckets).agg(F.sum("distinct")).first()[0] or 0)
    known_words = max(distinct - 1, 0)  # the start of a text is no word

    def traverse(block: pa.Table, counts: pa.Table) -> pa.Table:
        parts = []
        for row in block.to_pylist():
            found = _score(row, counts.to_pylist(), buckets, known_words, tokens, piece_words)
            parts.append(pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), **found}))
        return pa.concat_tables(parts)

    return (blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        traverse, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
