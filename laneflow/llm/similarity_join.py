"""Join texts whose sets of word n-grams are similar, by Jaccard coefficient.

A text's set holds its distinct runs of ``SHINGLE`` words; a shorter text is a
single run and a text without words has the empty set, which links with
nothing.  Two texts link when ``100 * shared >= SIMILAR * all`` over their sets.
The result is exact but for collisions of 64-bit keys, whatever the skew.

1. Equal sets are one set from here on; texts share its answers.
2. All runs get one global order, rare ones first by a sketch of fixed size.
   Similar sets must share one of their first runs, so only those are indexed,
   with their position.  Runs that no other set has are dropped (``census``).
3. Relations between sets save comparing all pairs of an index list.  A list's
   centre is the set in which the run comes first.  Every set is compared with
   the centre that it shares most lists with, and moves on to a larger one if
   its centre is close to that.  Linked sets share their
   component, and only sets of different components matter from here on.
4. Two sets with one centre are judged by what sets them apart from it: they
   differ in as many runs as both do from the centre, less twice the
   differences that they have in common.  So sets with too few common
   differences need no comparison, and a large group of similar sets costs
   about one for each.
5. Sets with different centres are judged by the distance of the centres: if
   ``y`` and ``z`` differ from theirs in ``d`` and ``e`` runs, they differ from
   each other in at least the centres' distance less ``d + e``.  Only pairs that
   this does not decide are compared run by run.

Entries of an index list are skipped by position: all that two sets share comes
at or after the first run that they share, so the first of their common lists
leave enough runs in both.  Later lists need no look.

A null text has no words.  Repeated rows are linked by their equal sets; each
gets a row.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneflow.llm.census import (REQUESTS, answers, batch, packed, packed_keys, requests, totals, unpacked,
                                 unpacked_keys)
from laneflow.llm.components import components
from laneflow.llm.tables import only_rows, stored, with_row_keys
from laneflow.llm.words import mixed, text_chunks, words

SHINGLE = 5
SIMILAR = 80
#: Cells of the sketch that orders runs; each knows about how often its runs occur.
SKETCH_BITS = 22
SKETCH_SLICES = 64
BLOCK_RUNS = 250_000
BUCKET_RUNS = 250_000

SETS = "doc_id long, n_shingles long, key long, slice int, counts binary"
BLOCKS = "block string, keys binary, sizes binary, firsts binary, runs binary, n_runs long"
POSTINGS = "run long, key long, n long, place long"
COMPARED = "a long, b long, away long, apart array<long>"
#: Sets belong to a centre if at most one run in so many of both is only in one of them.
CLOSE = 3
#: Index lists are skipped where two sets have too few runs left, give or take this share of both sizes.
SPARE = 0.01


class Sets:
    """The sets of runs of a few texts: ``runs[at[i]:at[i + 1]]``, ascending, is that of text ``i``."""

    def __init__(self, texts: pa.Array):
        cut = words(texts)
        end = cut.first[1:][cut.text]
        here = np.arange(len(cut.key))
        runs = np.zeros(len(cut.key), np.uint64)
        for i in range(SHINGLE):
            part = mixed(cut.key[i:] + np.uint64(i))
            runs[:len(part)] += np.where(here[i:] < end[:len(part)], part, np.uint64(0))
        begins = (here + SHINGLE <= end) | (here == cut.first[:-1][cut.text])
        self._set(mixed(runs[begins]), cut.text[begins], len(texts))

    def _set(self, runs: np.ndarray, owner: np.ndarray, n: int) -> None:
        order = np.lexsort((runs, owner))
        runs, owner = runs[order], owner[order]
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
        self.runs, self.owner = runs[new], owner[new]
        self.at = np.searchsorted(self.owner, np.arange(n + 1))
        self.size = np.diff(self.at)

    def keys(self) -> np.ndarray:
        """A key for each whole set."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(self.runs + np.uint64(1)), dtype=np.uint64)])
        return mixed(sums[self.at[1:]] - sums[self.at[:-1]] + self.size.astype(np.uint64)).view(np.int64)

    def ordered(self, levels: np.ndarray) -> None:
        """Rename and sort the runs so that rare ones come first."""
        level = levels[self.runs >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64)
        self._set(level << np.uint64(58) | self.runs >> np.uint64(6), self.owner, len(self.size))


def _new_sets(sets: Sets, keys: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which texts have a set that is neither empty nor in ``seen``; adds it."""
    new = np.zeros(len(keys), bool)
    for i, key in enumerate(keys.tolist()):
        if sets.size[i] and key not in seen:
            seen.add(key)
            new[i] = True
    return new


def _sets_and_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and key of every text's set; at the end, how often the runs of each cell occurred."""
    sketch, seen = np.zeros(1 << SKETCH_BITS, np.int32), set()
    for rows in batches:
        for chunk in text_chunks(rows, "text"):
            sets = Sets(chunk.column("text"))
            keys = sets.keys()
            new = _new_sets(sets, keys, seen)
            cells = (sets.runs[new[sets.owner]] >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
            np.add.at(sketch, cells, 1)
            n = chunk.num_rows
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(sets.size, pa.int64()), pa.array(keys, mask=sets.size == 0),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names=["doc_id", "n_shingles", "key", "slice", "counts"])
    if seen:
        slices = np.split(np.minimum(sketch, 65535).astype(np.uint16), SKETCH_SLICES)
        yield batch([[None, None, None, i, packed(part)] for i, part in enumerate(slices)], SETS)


def _levels(slices: pa.Table) -> pa.Table:
    """Add up one slice of all sketches; counts are rounded to powers of two."""
    total = sum(unpacked(part.as_py(), np.uint16).astype(np.int64) for part in slices.column("counts"))
    levels = np.minimum(np.ceil(np.log2(total + 1)), 63).astype(np.uint8)
    return pa.table({"slice": slices.column("slice")[:1], "levels": pa.array([levels.tobytes()])})


def _first_runs(levels, similar: int, block_runs: int):
    """Index blocks: of each set, the runs that a similar set must share one of."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, parts, size = set(), [], 0

        def block() -> pa.RecordBatch:
            keys, sizes, firsts, runs = (np.concatenate(column) for column in zip(*parts))
            content = [packed(keys), packed(sizes), packed(firsts), packed_keys(runs)]
            return batch([[hashlib.sha256(b"".join(content)).hexdigest(), *content, len(runs)]], BLOCKS)

        for rows in batches:
            for chunk in text_chunks(rows, "text"):
                sets = Sets(chunk.column("text"))
                keys = sets.keys()
                new = _new_sets(sets, keys, seen)
                sets.ordered(levels.value)
                first = sets.size - -(-similar * sets.size // 100) + 1
                place = np.arange(len(sets.runs)) - sets.at[:-1][sets.owner]
                runs = sets.runs[new[sets.owner] & (place < first[sets.owner])]
                parts.append((keys[new], sets.size[new], np.minimum(first, sets.size)[new], runs))
                size += len(runs)
                if size >= block_runs:
                    yield block()
                    parts, size = [], 0
        if size:
            yield block()

    return index


def _ask(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                runs, counts = np.unique(mixed(unpacked_keys(row["runs"])), return_counts=True)
                yield batch(requests(row["block"], runs, counts, buckets), REQUESTS)

    return ask


def _shared_runs(buckets: int):
    """The postings of a block's runs that occur in two sets or more."""

    def postings(blocks: pa.Table, answered: pa.Table) -> pa.Table:
        parts = [pa.table({name: pa.array([], pa.int64()) for name in ("run", "key", "n", "place")})]
        for row in blocks.to_pylist():
            runs = unpacked_keys(row["runs"])
            distinct, number = np.unique(mixed(runs), return_inverse=True)
            shared = totals(distinct, answered.to_pylist(), buckets)[number] > 1
            firsts = unpacked(row["firsts"], np.int64)
            owner = np.repeat(np.arange(len(firsts)), firsts)
            place = np.arange(len(runs)) - np.repeat(np.cumsum(firsts) - firsts, firsts)
            parts.append(pa.table({"run": runs.view(np.int64)[shared],
                                   "key": unpacked(row["keys"], np.int64)[owner][shared],
                                   "n": unpacked(row["sizes"], np.int64)[owner][shared], "place": place[shared]}))
        return pa.concat_tables(parts)

    return postings


def shared_runs(docs: DataFrame, sets: DataFrame, similar: int, block_runs: int, bucket_runs: int) -> DataFrame:
    """The index: ``run, key, n, place`` of first runs that several sets have."""
    slices = sets.where("slice is not null").select("slice", "counts").groupBy("slice")
    sketch = slices.applyInArrow(_levels, "slice int, levels binary").orderBy("slice").collect()
    levels = np.frombuffer(b"".join(row.levels for row in sketch), np.uint8)
    levels = docs.sparkSession.sparkContext.broadcast(levels)
    blocks = stored(docs.select("text").mapInArrow(_first_runs(levels, similar, block_runs), BLOCKS), "run-blocks")
    buckets = int((blocks.agg(F.sum("n_runs")).first()[0] or 0) // bucket_runs) + 1
    answered = answers(blocks.mapInArrow(_ask(buckets), REQUESTS))
    found = blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(_shared_runs(buckets), POSTINGS)
    return stored(found, "shared-runs")


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text's set in a compact form: 40 bits of each run."""
    for rows in batches:
        for chunk in text_chunks(rows, "text"):
            sets = Sets(chunk.column("text"))
            short = sets.runs >> np.uint64(24)
            yield batch([[key, packed_keys(short[a:b])] for key, a, b in
                         zip(sets.keys().tolist(), sets.at, sets.at[1:])], "key long, runs binary")


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs that only one set of a pair has: their number and, if the sets share half their runs, all of them."""
    for rows in batches:
        pairs, last, a_runs = [], None, None
        for a, b, a_set, b_set in zip(*(rows.column(name).to_pylist() for name in ("a", "b", "a_runs", "b_runs"))):
            if a != last:
                last, a_runs = a, unpacked_keys(a_set)
            b_runs = unpacked_keys(b_set)
            apart = np.setxor1d(a_runs, b_runs, assume_unique=True).astype(np.int64)
            near = CLOSE * len(apart) <= len(a_runs) + len(b_runs)
            pairs.append([a, b, len(apart), apart.tolist() if near else None])
        yield batch(pairs, COMPARED)


class SimilarityJoin:
    """Links between the sets of ``docs``; see the module for the method."""

    def __init__(self, docs: DataFrame, similar: int = SIMILAR, block_runs: int = BLOCK_RUNS,
                 bucket_runs: int = BUCKET_RUNS):
        self.similar = similar
        self.docs = docs.select("doc_id", "text")
        rows = stored(self.docs.mapInArrow(_sets_and_sketch, SETS), "run-sets")
        #: Per text: ``doc_id, n_shingles, key``.
        self.sets = rows.where("slice is null").select("doc_id", "n_shingles", "key")
        filled = self.sets.where("key is not null")
        self.first = stored(filled.groupBy("key").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
        copies = filled.select("doc_id").join(self.first.select("doc_id"), "doc_id", "left_anti")
        distinct = self.docs.join(stored(copies.distinct(), "copies"), "doc_id", "left_anti")
        self.index = shared_runs(distinct, rows, similar, block_runs, bucket_runs)

    def most_away(self, sizes: Column) -> Column:
        """Runs that two linked sets of these sizes together can differ in."""
        return sizes * (100 - self.similar) / (100 + self.similar)

    def least_shared(self, sizes: Column) -> Column:
        """Runs that two linked sets of these sizes together must share."""
        return sizes * self.similar / (100 + self.similar)

    def least_lists(self, sizes: Column, larger: Column) -> Column:
        """Index lists that two linked sets must share: all runs but the first ones of the larger can be outside."""
        return self.least_shared(sizes) - F.ceil(larger * self.similar / 100) + 1

    def compared(self, pairs: DataFrame) -> DataFrame:
        """``a, b`` with ``away``, the number of runs that only one has, and ``apart``, those runs of close pairs."""
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        texts = stored(self.first.join(keys, "key").select("doc_id").distinct(), "texts-to-compare")
        whole = (self.docs.join(texts, "doc_id", "left_semi").select("text")
                 .mapInArrow(_whole_sets, "key long, runs binary").dropDuplicates(["key"]))
        whole = stored(whole, "whole-sets")
        a = whole.select(F.col("key").alias("a"), F.col("runs").alias("a_runs"))
        b = whole.select(F.col("key").alias("b"), F.col("runs").alias("b_runs"))
        both = pairs.select("a", "b").join(b, "b").join(a, "a").select("a", "b", "a_runs", "b_runs")
        return stored(both.mapInArrow(_differences, COMPARED), "compared-sets")

    def to_centres(self) -> DataFrame:
        """Each set of the index compared with the centre that it shares most lists with."""
        centres = self.index.groupBy("run").agg(F.min(F.struct("place", "key", "n")).alias("centre"))
        n, other, sizes = F.col("n"), F.col("centre.n"), F.col("n") + F.col("centre.n")
        reachable = (F.least("place", "centre.place") + F.least(n - F.col("place"), other - F.col("centre.place")))
        near = (self.index.join(centres, "run")
                .where((F.col("key") != F.col("centre.key")) & (reachable >= self.least_shared(sizes)))
                .groupBy("key", "n", F.col("centre.key").alias("centre"), other.alias("centre_n"))
                .agg(F.count("*").alias("lists"))
                .where(F.col("lists") >= self.least_lists(n + F.col("centre_n"), F.greatest("n", "centre_n")))
                .groupBy("key", "n").agg(F.max(F.struct("lists", "centre", "centre_n")).alias("best")))
        pairs = stored(near.select(F.col("best.centre").alias("a"), F.col("key").alias("b"), n,
                                   (n + F.col("best.centre_n")).alias("sizes")), "sets-and-centres")
        return stored(self.compared(pairs).join(pairs, ["a", "b"]), "centres")

    def to_larger_centres(self, members: DataFrame) -> DataFrame:
        """Members of a centre that is close to one with more members, compared with that one."""
        close = self.compared(stored(self.centre_pairs(members), "centre-pairs")).where("apart is not null")
        crowds = members.groupBy("centre").agg(F.count("*").alias("members"))
        a = crowds.select(F.col("centre").alias("a"), F.struct("members", F.col("centre").alias("key")).alias("one"))
        b = a.select(F.col("a").alias("b"), F.col("one").alias("other"))
        moves = (close.join(a, "a").join(b, "b").groupBy(F.least("one", "other")["key"].alias("centre"))
                 .agg(F.max(F.greatest("one", "other"))["key"].alias("a")))
        larger = members.select(F.col("key").alias("a"), F.col("n").alias("larger_n"))
        pairs = stored(members.join(moves, "centre").join(larger, "a").where("a <> key").select(
            "a", F.col("key").alias("b"), "n", (F.col("n") + F.col("larger_n")).alias("sizes")), "sets-and-centres")
        return stored(self.compared(pairs).join(pairs, ["a", "b"]), "larger-centres")

    def linked(self, compared: DataFrame) -> DataFrame:
        """Links ``a, b`` among compared pairs with their ``sizes``."""
        return compared.where(F.col("away") <= self.most_away(F.col("sizes"))).select("a", "b")

    def members(self, close: DataFrame, links: DataFrame) -> DataFrame:
        """Per set of the index: ``key, n, component, centre`` and how far it is ``away`` from its centre."""
        linked = components(links)
        close = close.select(F.col("b").alias("key"), F.col("a").alias("centre"), "away")
        return stored(self.index.select("key", "n").distinct().join(linked, "key", "left").join(close, "key", "left")
                      .select("key", "n", F.coalesce("component", "key").alias("component"),
                              F.coalesce("centre", "key").alias("centre"), F.coalesce("away", F.lit(0)).alias("away")),
                      "members")

    def around_one_centre(self, members: DataFrame, close: DataFrame) -> DataFrame:
        """Pairs of sets with the same centre that may link, from their common differences.

        Differences are put in order, those that few sets have first.  Two sets
        have all common differences at or after the first one, so pairs are
        skipped where too few are left from there on.  What a set has of its own
        comes first, so most sets that only lack the same runs of the centre
        never meet.
        """
        apart = (close.select(F.col("b").alias("key"), F.explode("apart").alias("run"))
                 .join(members.select("key", "n", "component", "centre", "away"), "key"))
        spread = apart.groupBy("centre", "run").agg(F.count("*").alias("sets"))
        in_order = Window.partitionBy("key").orderBy("sets", "run")
        x = (apart.join(spread, ["centre", "run"])
             .withColumn("left", F.col("away") - F.row_number().over(in_order) + 1).where("sets > 1")
             .select("centre", "run", F.struct("key", "n", "component", "away", "left").alias("x")))
        x = stored(x, "common-differences")
        y = x.withColumnRenamed("x", "y")
        sizes = F.col("x.n") + F.col("y.n")
        least_common = (F.col("x.away") + F.col("y.away") - self.most_away(sizes)) / 2
        return (x.join(y, (x["centre"] == y["centre"]) & (x["run"] == y["run"])
                       & (F.col("x.component") != F.col("y.component")) & (F.col("x.key") < F.col("y.key"))
                       & (F.least("x.left", "y.left") >= least_common))
                .select(F.col("x.key").alias("a"), F.col("y.key").alias("b"), sizes.alias("sizes")).distinct())

    def centre_pairs(self, members: DataFrame) -> DataFrame:
        """Centres of different components whose members may link, from the blocks of each index list.

        A block holds one centre's members in one list, with the range of their
        sizes and positions.  Two blocks are skipped if even their best members
        have fewer runs left than they must share, less ``SPARE``.  Linked sets
        meet in their first common list and in one more for every spare run.
        """
        blocks = (self.index.join(members.drop("n"), "key").groupBy("run", "centre")
                  .agg(F.min("component").alias("one"), F.max("component").alias("other"), F.min("n").alias("least"),
                       F.max("n").alias("most"), F.max(F.col("n") - F.col("place")).alias("left")))
        blocks = stored(blocks, "index-blocks")
        a, b = blocks.alias("a"), blocks.alias("b")
        sizes, larger = F.col("a.least") + F.col("b.least"), F.greatest("a.most", "b.most")
        return (a.join(b, (F.col("a.run") == F.col("b.run")) & (F.col("a.centre") < F.col("b.centre"))
                       & ((F.col("a.one") != F.col("b.other")) | (F.col("a.other") != F.col("b.one")))
                       & (F.least("a.left", "b.left") >= self.least_shared(sizes) - SPARE * sizes)
                       & (100 * F.col("a.most") >= self.similar * F.col("b.least"))
                       & (100 * F.col("b.most") >= self.similar * F.col("a.least")))
                .groupBy(F.col("a.centre").alias("a"), F.col("b.centre").alias("b"))
                .agg(F.countDistinct("a.run").alias("lists"), F.min(sizes).alias("sizes"),
                     F.max(larger).alias("larger"))
                .where(F.col("lists") >= F.least(self.least_lists(F.col("sizes"), F.col("larger")),
                                                 F.floor(SPARE * F.col("sizes")) + 1)).select("a", "b"))

    def undecided(self, members: DataFrame, centres: DataFrame) -> DataFrame:
        """Pairs of members that may link, judged by how far their centres are apart."""
        a = members.select(F.struct("key", "n", "component", "away").alias("x"), F.col("centre").alias("a"))
        b = members.select(F.struct("key", "n", "component", "away").alias("y"), F.col("centre").alias("b"))
        x, y = F.col("x"), F.col("y")
        pairs = centres.join(a, "a").join(b, (centres["b"] == b["b"]) & (x["component"] != y["component"]) & (
            centres["away"] - x["away"] - y["away"] <= self.most_away(x["n"] + y["n"]))
            & (100 * F.least(x["n"], y["n"]) >= self.similar * F.greatest(x["n"], y["n"])))
        return pairs.select(F.least(x["key"], y["key"]).alias("a"), F.greatest(x["key"], y["key"]).alias("b"),
                            (x["n"] + y["n"]).alias("sizes")).distinct()

    def links(self) -> DataFrame:
        """Links ``a, b`` that connect the sets of every component."""
        near = self.to_centres()
        close, links = near.where("apart is not null"), self.linked(near)
        members = self.members(close, links)
        larger = self.to_larger_centres(members)
        moved = larger.where("apart is not null")
        close = stored(close.join(moved, "b", "left_anti").unionByName(moved), "close-sets")
        links = links.unionByName(self.linked(larger))
        members = self.members(close, links)
        centres = self.compared(stored(self.centre_pairs(members), "centre-pairs"))
        pairs = self.around_one_centre(members, close).unionByName(self.undecided(members, centres))
        pairs = stored(pairs, "undecided-sets")
        return links.unionByName(self.linked(self.compared(pairs).join(pairs, ["a", "b"])))


def similar_texts(docs: DataFrame, similar: int = SIMILAR, **sizes: int) -> DataFrame:
    """One row per text: ``doc_id, n_shingles`` and ``component_id``, the smallest id it is linked with."""
    join = SimilarityJoin(docs, similar, **sizes)
    own = F.coalesce(F.col("component"), F.col("key"))
    texts = join.sets.join(stored(components(join.links()), "components"), "key", "left").withColumn("component", own)
    first = stored(texts.where("key is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")),
                   "first-texts")  # its own table, so that Spark can split a large component in the join
    return texts.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """The row with the smallest id of every group of linked ones, with the columns of ``docs``.

    Rows are told apart by keys of their own, as ids may repeat or be null.
    """
    keyed = with_row_keys(docs, "keyed-documents")
    groups = similar_texts(keyed.select(F.col("row_key").alias("doc_id"), "row.text"), similar)
    ids = keyed.select("row_key", F.col("row.doc_id").alias("doc_id"))
    first = (groups.select(F.col("doc_id").alias("row_key"), "component_id").join(ids, "row_key")
             .groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")))
    return only_rows(keyed, first.select("first.row_key")).select("row.*")
