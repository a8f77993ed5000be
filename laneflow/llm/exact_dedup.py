"""Exact duplicates across loads of documents.

Texts are equal when they are identical without blanks.  Of equal texts, the
row with the most code points stays, then the one with the smallest id.  Every
row has a key of its own, so exactly one row of each group stays, also where
ids repeat or are null.

Every load becomes an immutable snapshot: its distinct texts and, for each
bucket of them, a static binary fuse filter.  A new load is first grouped by
itself, so that a text counts once however often it repeats.  The filters then
screen its distinct texts, and only those that pass are joined with the exact
texts of the snapshots, by all 256 bits of their digest and their length in
bytes.  The rest are new.

A null text counts as empty.  All empty texts are equal.  Rows that repeat an
id count as rows of their group.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from laneflow.llm import fuse_filter
from laneflow.llm.tables import only_rows, stored, with_row_keys
from laneflow.llm.words import whole_text, without_blanks

BUCKET_TEXTS = 1_000_000


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: ``row_key, doc_id, chars`` and the digest and length of its text without blanks."""
    plain = docs.select("row_key", "doc_id", F.length(whole_text("text")).alias("chars"),
                        without_blanks("text").alias("plain"))
    return plain.select("row_key", "doc_id", "chars", F.octet_length("plain").alias("bytes"),
                        F.sha2("plain", 256).alias("text_sha256"))


def distinct_texts(prints: DataFrame) -> DataFrame:
    """One row per text: ``text_sha256, bytes, group_size`` and ``best``, the row that stays."""
    best = F.min(F.struct((-F.col("chars")).alias("less_chars"), "doc_id", "row_key"))
    return (prints.groupBy("text_sha256", "bytes")
            .agg(F.count("*").alias("group_size"), best.alias("best")))


def _with_buckets(texts: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("text_sha256")
    return texts.withColumn("key", key).withColumn("bucket", F.pmod(key, F.lit(buckets)).cast("int"))


def _keys(table: pa.Table) -> np.ndarray:
    return table.column("key").to_numpy().view(np.uint64)


def _build(table: pa.Table) -> pa.Table:
    return pa.table({"bucket": table.column("bucket")[:1], "filter": pa.array([fuse_filter.build(_keys(table))])})


def _screen(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    found = np.zeros(len(incoming), bool)
    for filter_ in filters.column("filter").to_pylist():
        if len(incoming):
            found |= fuse_filter.contains(filter_, _keys(incoming))
    return incoming.append_column("maybe_known", pa.array(found))


class Snapshot:
    """The distinct texts of earlier loads with their filters."""

    def __init__(self, texts: DataFrame):
        """``texts`` as ``distinct_texts`` returns them, no text twice."""
        self.texts = stored(texts, "known-texts")
        self.buckets = self.texts.count() // BUCKET_TEXTS + 1
        keys = _with_buckets(self.texts, self.buckets).select("bucket", "key")
        self.filters = stored(keys.groupBy("bucket").applyInArrow(_build, "bucket int, filter binary"), "text-filters")

    def screened(self, incoming: DataFrame) -> DataFrame:
        """``incoming`` with ``maybe_known``; false is certain."""
        keyed = _with_buckets(incoming, self.buckets)
        flat = keyed.select("text_sha256", "bytes", "group_size", "best.*", "key", "bucket")
        schema = StructType([*flat.schema, StructField("maybe_known", BooleanType())])
        return (flat.groupBy("bucket").cogroup(self.filters.groupBy("bucket")).applyInArrow(_screen, schema)
                .select("text_sha256", "bytes", "group_size", F.struct("less_chars", "doc_id", "row_key").alias("best"),
                        "maybe_known"))

    def extended(self, load: DataFrame) -> Snapshot:
        """A new snapshot that also covers ``load`` (rows of ``fingerprints``)."""
        incoming = stored(self.screened(distinct_texts(load)), "screened-texts")
        maybe = incoming.where("maybe_known").select(
            "text_sha256", "bytes", F.col("group_size").alias("more"), F.col("best").alias("other"))
        same = ["text_sha256", "bytes"]
        known = self.texts.join(maybe, same, "left").select(
            *same, (F.col("group_size") + F.coalesce("more", F.lit(0))).alias("group_size"),
            F.least("best", "other").alias("best"))
        passed_by_chance = incoming.where("maybe_known").join(self.texts, same, "left_anti")
        new = incoming.where("not maybe_known").unionByName(passed_by_chance).drop("maybe_known")
        return Snapshot(known.unionByName(new))


def in_loads(prints: DataFrame, loads: int) -> Iterator[DataFrame]:
    """Deal one table out to ``loads`` loads by id."""
    for load in range(loads):
        yield prints.where(F.pmod(F.xxhash64("doc_id"), F.lit(loads)) == load)


def _grouped(docs: DataFrame, loads: int) -> DataFrame:
    """Per row of ``row_key, doc_id, text``: its key and what ``exact_duplicates`` returns."""
    prints = stored(fingerprints(docs), "text-digests")
    first, *later = in_loads(prints, loads)
    snapshot = Snapshot(distinct_texts(first))
    for load in later:
        snapshot = snapshot.extended(load)
    groups = snapshot.texts.select("text_sha256", "bytes", "group_size", F.col("best.doc_id").alias("keep_id"),
                                   F.col("best.row_key").alias("keep_key"))
    return (prints.join(groups, ["text_sha256", "bytes"])
            .select("row_key", "doc_id", "keep_id", "group_size", (F.col("row_key") == F.col("keep_key")).alias("kept"),
                    "text_sha256"))


def exact_duplicates(docs: DataFrame, loads: int = 2) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The table is taken up in ``loads`` loads, each screened against the
    snapshot of those before.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("row_key"), "doc_id", "text")
    return _grouped(keyed, loads).drop("row_key")


def without_duplicates(docs: DataFrame, loads: int = 2) -> DataFrame:
    """The documents that stay, one of each group, with the columns of ``docs``."""
    keyed = with_row_keys(docs, "keyed-documents")
    kept = _grouped(keyed.select("row_key", "row.doc_id", "row.text"), loads).where("kept").select("row_key")
    return only_rows(keyed, kept).select("row.*")
