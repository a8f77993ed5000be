"""Pack documents into training sequences of fixed length.

A sequence holds a fixed number of words.  Texts that are longer fill
whole sequences first; only their rest is packed with others.  Two pieces
conflict, and never share a sequence, if they are copies of one text (equal
without blanks, or of one cluster where clusters are given) or come from the same
strand of a source.

A source has as many strands as pieces of it may share a sequence.  By default
that is ``EVENNESS`` times its even share: its pieces divided by the sequences
that all pieces fill.  So sources stay mixed, and sequences get full even if
there is one source only.

Packing is best-fit: the largest piece comes first and goes to the open
sequence with the least room that still takes it.  Open sequences are kept in
order of their room, with bitmaps of their sources and groups of copies.  The
search starts at the first one that is large enough and goes on to the next
until none of its bits clash.  Pieces that fit nowhere open a new sequence.

Documents are dealt out to shards of a bounded number of rows, each packed by
itself.  A null source conflicts with nothing.  Texts without words take no
room and are left out, null texts too.  Repeated rows are copies of each other.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneflow.llm.tables import stored
from laneflow.llm.words import without_blanks, word_count

SEQUENCE_WORDS = 2048
SHARD_ROWS = 4096
SEED = 29
EVENNESS = 2
PIECES = "sequence string, place int, doc_id long, text_key long, begin long, end long"


def best_fit(sizes: list[int], sources: list[int], copies: list[int], room: int) -> list[int]:
    """The bin of each piece, for pieces in descending order of size.

    ``sources`` and ``copies`` have one bit for each piece, or none (0) where
    it conflicts with nothing.
    """
    rooms: list[int] = []  # of open bins, ascending; the lists below are in the same order
    names: list[int] = []
    source_bits: list[int] = []
    copy_bits: list[int] = []
    result = []
    opened = 0
    for size, source, copy in zip(sizes, sources, copies):
        at = bisect_left(rooms, size)
        while at < len(rooms) and (source_bits[at] & source or copy_bits[at] & copy):
            at += 1
        if at < len(rooms):
            left, name = rooms.pop(at) - size, names.pop(at)
            source, copy = source_bits.pop(at) | source, copy_bits.pop(at) | copy
        else:
            left, name = room - size, opened
            opened += 1
        result.append(name)
        if left:
            at = bisect_left(rooms, left)
            rooms.insert(at, left)
            names.insert(at, name)
            source_bits.insert(at, source)
            copy_bits.insert(at, copy)
    return result


def _bits(keys: pd.Series, shared_only: bool = False) -> list[int]:
    """A bit for each distinct key, 0 for null and, if asked, for keys that occur once."""
    if shared_only:
        keys = keys.where(keys.duplicated(keep=False))
    return [1 << code if code >= 0 else 0 for code in pd.factorize(keys)[0].tolist()]


def _strands(rest: pd.DataFrame, room: int, source_pieces: int | None) -> pd.Series:
    """A number for each strand of a source; pieces take turns.  Null where there is no source."""
    pieces = rest.groupby("source")["length"].transform("size")
    sequences = -(-rest["length"].sum() // room)
    strands = source_pieces or np.ceil(EVENNESS * pieces / sequences)
    source = pd.Series(pd.factorize(rest["source"])[0], rest.index)
    turn = rest.groupby("source").cumcount() % strands
    return (source * len(rest) + turn).where(source >= 0)


def _pack_shard(shard: pd.DataFrame, room: int, source_pieces: int | None) -> pd.DataFrame:
    """Sequences of one shard; columns ``shard, doc_id, source, text_key, cluster, size``."""
    number = shard["shard"].iloc[0]
    shard = shard.sort_values(["size", "doc_id"], ignore_index=True)
    full = (shard["size"] // room).to_numpy()
    whole = shard.loc[shard.index.repeat(full), ["doc_id", "text_key"]]
    nth = whole.groupby(level=0).cumcount()
    whole = whole.assign(begin=nth * room, end=(nth + 1) * room)
    whole["sequence"] = [f"{number}-w{i}" for i in range(len(whole))]

    rest = shard.assign(begin=full * room, end=shard["size"])
    rest = rest.assign(length=rest["end"] - rest["begin"]).query("length > 0")
    rest = rest.sort_values(["length", "doc_id"], ascending=[False, True], kind="stable")
    strands = _strands(rest, room, source_pieces)
    bins = best_fit(rest["length"].tolist(), _bits(strands), _bits(rest["cluster"], True), room)
    rest["sequence"] = [f"{number}-{i}" for i in bins]
    pieces = pd.concat([whole, rest])[["sequence", "doc_id", "text_key", "begin", "end"]]
    pieces.insert(1, "place", pieces.groupby("sequence").cumcount())
    return pieces


def pack(docs: DataFrame, room: int = SEQUENCE_WORDS, shard_rows: int = SHARD_ROWS,
         source_pieces: int | None = None, cluster: str | None = None) -> DataFrame:
    """One row per piece: ``sequence, place, doc_id`` and its words ``begin`` to ``end``.

    ``text_key`` tells texts with the same id apart, as a mix may have them.
    ``room`` is the number of words in a sequence, ``source_pieces`` how many
    pieces of one source it may hold.  ``cluster`` names a column with groups of
    similar texts, such as those of ``similarity_join``; without it, only equal
    texts are copies.
    """
    text_key = F.xxhash64(without_blanks("text"))
    pieces = stored(docs.select("doc_id", "source", text_key.alias("text_key"),
                                (F.xxhash64(cluster) if cluster else text_key).alias("cluster"),
                                word_count("text").alias("size")).where("size > 0"), "pack-sizes")
    shards = pieces.count() // shard_rows + 1
    shard = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(shards))
    return (pieces.withColumn("shard", shard).groupBy("shard")
            .applyInPandas(lambda rows: _pack_shard(rows, room, source_pieces), PIECES))
