"""Align the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE file, tokenizer B a sentence-piece model.  Both
cut the same bytes, so an A token and a B token that overlap are linked.  Where
tokens of both end at the same byte, a group ends.  How often an A id and a B id
are linked in the whole corpus tells which ids stand for each other.

Texts are tokenized in blocks.  Within a block, all steps are Arrow operations on
flat token columns: byte ends by running sums per text, common ends by a hash
join, counts of linked ids by grouping.  Spark adds up the counts of all blocks
and hands each block the totals of its own pairs of ids.

B puts a space before each text, so A gets one as well.  Names of special tokens
inside texts are plain text.  A null or empty text has no tokens, and neither has
a text whose bytes a tokenizer changes; such rows hold zeros and an empty digest.
Repeated rows count every time, and a text is never cut, however long.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneflow.llm.tables import stored
from laneflow.llm.words import text_chunks

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 21

#: How byte-level BPE cuts a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_COUNTED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_SHIFT = 32


class Tokenizer(NamedTuple):
    """How to encode many texts, and the bytes of every id."""

    encode: object
    pieces: pa.BinaryArray
    lengths: pa.Int64Array


def _tokenizer(encode, pieces: list[bytes]) -> Tokenizer:
    return Tokenizer(encode, pa.array(pieces, pa.binary()), pa.array(map(len, pieces), pa.int64()))


@lru_cache
def byte_tokenizer(path: str) -> Tokenizer:
    """A byte-level BPE vocabulary, whose ids are also the order of its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    ranks = {bytes(byte_of[char] for char in entry): number
             for entry, number in content["model"]["vocab"].items() if entry not in special}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, number in ranks.items():
        pieces[number] = piece
    return _tokenizer(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], pieces)


@lru_cache
def piece_tokenizer(path: str) -> Tokenizer:
    """A sentence-piece model, with U+2581 as a space and byte pieces as their byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
              for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return _tokenizer(lambda texts: model.encode(texts, num_threads=1), pieces)


def _running(values: pa.Array) -> pa.Array:
    """Sums of all values before each place, and of all values at the end."""
    return pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(values.cast(pa.int64()))])


def _sums(values: pa.Array, offsets: pa.Array) -> pa.Array:
    """The sum of each segment of ``values``."""
    at = _running(values).take(offsets)
    return pc.subtract(at[1:], at[:-1])


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())


def tokens(ids: pa.ListArray, tokenizer: Tokenizer, name: str) -> pa.Table:
    """One row per token: its text ``doc``, the byte ``end``, its id and its number in the block."""
    doc, flat = pc.list_parent_indices(ids), pc.list_flatten(ids)
    running = _running(tokenizer.lengths.take(flat))
    begins = running.take(ids.offsets[:-1]).take(doc)
    return pa.table({"doc": doc, "end": pc.subtract(running[1:], begins), name: flat,
                     f"{name}_no": pa.array(np.arange(len(flat)))})


def _spells(ids: pa.ListArray, texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """Whether the tokens of each text spell a space and the text."""
    spelled = pa.ListArray.from_arrays(ids.offsets, tokenizer.pieces.take(ids.flatten()))
    wanted = pc.binary_join_element_wise(" ", texts, "").cast(pa.binary())
    return pc.equal(pc.binary_join(spelled, b""), wanted)


def encoded(texts: pa.Array, a: Tokenizer, b: Tokenizer) -> list[pa.ListArray]:
    """The ids of both tokenizers for every text; none for texts whose bytes one of them changes."""
    texts = texts.cast(pa.string()).fill_null("")
    ids = [pa.array(side.encode(texts.to_pylist()), pa.list_(pa.int64())) for side in (a, b)]
    same = pc.and_(_spells(ids[0], texts, a), _spells(ids[1], texts, b))
    same = pc.and_(same, pc.not_equal(texts, ""))
    if pc.all(same).as_py():
        return ids
    return [pa.array([text_ids if ok else [] for text_ids, ok in zip(side.to_pylist(), same.to_pylist())],
                     side.type) for side in ids]


def links(a: pa.Table, b: pa.Table) -> pa.Table:
    """One row per pair of overlapping tokens, in order; ``closes`` where both end.

    Two overlapping tokens share a piece of text that ends where one of them
    does.  So every byte at which any token ends stands for one pair: the
    tokens there, or the next ones to end.
    """
    ends = a.join(b, ["doc", "end"], join_type="full outer", use_threads=False)
    ends = ends.sort_by([("doc", "ascending"), ("end", "ascending")]).combine_chunks()
    closes = pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"]))
    filled = {name: pc.fill_null_backward(ends[name]) for name in ("a", "b")}
    return pa.table({"doc": ends["doc"], **filled, "a_no": ends["a_no"], "b_no": ends["b_no"], "closes": closes})


def _joined(ids: pa.Array, offsets: pa.Array, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), separator)


def group_texts(a: pa.Table, b: pa.Table, linked: pa.Table, docs: int) -> tuple[np.ndarray, list[str]]:
    """The number of groups of each text, and all of them as ``a1,a2|b1;a3|b2,b3``."""
    last = linked.filter(linked["closes"])
    sides = []
    for side, name in ((a, "a"), (b, "b")):
        until = pc.add(last[f"{name}_no"], 1).cast(pa.int32()).combine_chunks()
        ids = side[name].cast(pa.string()).combine_chunks()
        sides.append(_joined(ids, pa.concat_arrays([pa.array([0], pa.int32()), until]), ","))
    sizes = np.bincount(last["doc"].to_numpy(), minlength=docs)
    return sizes, _joined(pc.binary_join_element_wise(*sides, "|"), _offsets(sizes), ";").to_pylist()


def aligned_block(texts: pa.Array, a: Tokenizer, b: Tokenizer) -> dict[str, pa.Array]:
    """Counts and links of every text; the first row also has the pairs of ids of the block and their counts.

    ``links`` are places in those pairs.
    """
    ids_a, ids_b = encoded(texts, a, b)
    side_a, side_b = tokens(ids_a, a, "a"), tokens(ids_b, b, "b")
    linked, docs = links(side_a, side_b), len(texts)
    n_groups, groups = group_texts(side_a, side_b, linked, docs)
    n_links = np.bincount(linked["doc"].to_numpy(), minlength=docs)
    pair = pc.bit_wise_or(pc.shift_left(linked["a"], _SHIFT), linked["b"])
    counts = pa.table({"pair": pair}).group_by("pair", use_threads=False).aggregate([("pair", "count")])
    place = pc.index_in(pair, value_set=counts["pair"].combine_chunks()).combine_chunks()
    rest = [None] * (docs - 1)
    return {"n_a": pc.list_value_length(ids_a).cast(pa.int64()), "n_b": pc.list_value_length(ids_b).cast(pa.int64()),
            "n_groups": pa.array(n_groups, pa.int64()), "n_links": pa.array(n_links, pa.int64()),
            "groups_sha256": pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
            "links": pa.ListArray.from_arrays(_offsets(n_links), place),
            "pairs": pa.array([counts["pair"].to_pylist(), *rest], pa.list_(pa.int64())),
            "counts": pa.array([counts["pair_count"].to_pylist(), *rest], pa.list_(pa.int64()))}


def _summed(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Add up the totals of the links of each text of a block."""
    totals = totals.sort_by("place")
    links_of = docs["links"].combine_chunks()
    place, offsets = links_of.flatten(), _offsets(docs["n_links"].to_numpy())
    sums = [_sums(totals[name].combine_chunks().take(place), offsets) for name in ("best", "total")]
    return pa.table([*(docs[name] for name in docs.column_names[1:-1]), *sums],
                    names=[*docs.column_names[1:-1], "n_best", "count_sum"])


def align(docs: DataFrame, byte_bpe: str | None = None, pieces: str | None = None,
          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Alignment of every text of ``doc_id, text``.

    The paths of the tokenizers must exist on all executors; by default they lie
    in the folder ``TOKENIZER_DIR``.  Returns ``doc_id``, the number of tokens,
    groups and links, a digest of all groups, ``n_best``, the links whose pair of
    ids is the most frequent of its B id, and ``count_sum``, the corpus-wide
    counts of all links added up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        a = byte_tokenizer(byte_bpe or os.path.join(folder, BYTE_BPE))
        b = piece_tokenizer(pieces or os.path.join(folder, PIECES))
        block = TaskContext.get().partitionId() << _SHIFT
        for batch in batches:
            for chunk in text_chunks(batch, "text", block_bytes):
                found = aligned_block(chunk.column("text"), a, b)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * chunk.num_rows, pa.int64()), chunk.column("doc_id"), *found.values()],
                    names=["block", "doc_id", *found])
                block += 1

    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = stored(docs.select("doc_id", "text").mapInArrow(
        run, f"block long, doc_id {id_type}, {_COUNTED}, links array<int>, pairs array<long>, counts array<long>"),
        "aligned-blocks")
    pairs = blocks.where("pairs is not null").select(
        "block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "entry")).select(
        "block", "place", F.col("entry.pairs").alias("pair"), F.col("entry.counts").alias("n"))
    b_id = F.col("pair").bitwiseAND(F.lit((1 << _SHIFT) - 1))
    totals = (pairs.groupBy("pair").agg(F.sum("n").alias("total"))
              .withColumn("best", (F.col("total") == F.max("total").over(Window.partitionBy(b_id))).cast("long")))
    answers = pairs.join(totals, "pair").select(
        F.col("block").alias("of_block"), "place", "total", "best")
    rows = blocks.select("block", "doc_id", *(field.split()[0] for field in _COUNTED.split(", ")), "links")
    return (rows.groupBy("block").cogroup(answers.groupBy("of_block"))
            .applyInArrow(_summed, f"doc_id {id_type}, {_COUNTED}, n_best long, count_sum long"))
