"""Mix sources to target weights, in equal blocks of words.

Every source gets a target: its weighted share of the mix, at most a fixed
multiple of its own words.  Targets are turned into whole blocks of words by
Sainte-Lague apportionment (each next block goes to the highest quotient
``target / (2 * blocks + 1)``), first among sources, then among the shards of
each source.  A shard lines its documents up in a seeded order and takes its
quota as consecutive blocks from a seeded start, going round as often as
needed, so that few documents are cut and reruns agree.  Blocks shrink where the
smallest target would otherwise be less than ``LEAST_BLOCKS`` of them.

Null texts have no words and are never taken.  A null source is a source of
its own, ranked last.  Repeated rows count and are taken row by row.  An empty
table gives an empty mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneflow.llm.tables import stored
from laneflow.llm.words import whole_text, word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 64
LEAST_BLOCKS = 20
SHARD_WORDS = 2_000_000
SHARD_ROWS = 5_000
SEED = 17


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Sainte-Lague seats for ``votes``, none above ``most``; ties go to the earlier entry.

    The divisor is found by halving an interval; what is left then are ties
    for the last seats, which go to the highest quotients.
    """
    votes, most = np.asarray(votes, float), np.asarray(most, np.int64)
    most = np.where(votes > 0, most, 0)
    seats = min(int(seats), int(most.sum()))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)

    def at(divisor: float) -> np.ndarray:
        return np.minimum(np.floor(np.minimum(votes / divisor + 0.5, most)), most).astype(np.int64)

    low, high = votes[votes > 0].min() / (2.0 * most.max() + 2), votes.max() * 4
    for _ in range(200):
        middle = (low + high) / 2
        if not low < middle < high:
            break
        low, high = (middle, high) if at(middle).sum() > seats else (low, middle)
    got = at(high)
    while (left := seats - int(got.sum())) > 0:
        open_ = np.flatnonzero(got < most)
        best = np.argsort(-votes[open_] / (2 * got[open_] + 1), kind="stable")[:left]
        got[open_[best]] += 1
    return got


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its words, rows, number and target, from rows ``source, size``.

    All sources share ``SHARE`` times all words by weight.  A source whose part
    exceeds ``MOST_REPEATS`` times its words stops there, and the excess is
    shared again by weight: in the end ``target = min(limit, weight * level)``
    with one level for all.  The table has one row per source, so its running
    sums go through a single task.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in WEIGHTS))
    per = (per.withColumn("source_no", number)
           .withColumn("weight", F.get(weights, F.col("source_no") % len(WEIGHTS)))
           .withColumn("most", F.col("source_size") * float(MOST_REPEATS)))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    per = per.withColumn("level", level)
    reached = F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(everything)
    return (per.withColumn("target", F.least("most", F.coalesce(reached, F.lit(float("inf"))) * F.col("weight")))
            .select("source", "source_no", "source_size", "source_rows", "target"))


def _most_blocks(words: pd.Series, block: int) -> pd.Series:
    return -(-words * MOST_REPEATS // block)


def _blocks_per_source(sources: pd.DataFrame, block: int) -> pd.DataFrame:
    sources = sources.sort_values("source_no", ignore_index=True)
    seats = round(sources["target"].sum() / block)
    blocks = apportion(sources["target"], seats, _most_blocks(sources["source_size"], block))
    return pd.DataFrame({"source_no": sources["source_no"], "source_blocks": blocks})


def _blocks_per_shard(shards: pd.DataFrame, block: int) -> pd.DataFrame:
    shards = shards.sort_values("shard", ignore_index=True)
    most = _most_blocks(shards["shard_size"], block)
    blocks = apportion(shards["shard_size"], shards["source_blocks"].max(), most)
    return pd.DataFrame({"source_no": shards["source_no"], "shard": shards["shard"],
                         "shard_size": shards["shard_size"], "blocks": blocks})


def mix(docs: DataFrame, keep_rows: bool = False, block: int = BLOCK_WORDS,
        shard_words: int = SHARD_WORDS) -> DataFrame:
    """What the mix takes of every document, in blocks of at most ``block`` words.

    Returns ``doc_id, size, source_size, target, taken`` and the word ranges
    taken, ``ranges`` (an array of ``begin, end``; a range per repetition).
    With ``keep_rows`` the whole input row comes along as ``row``.
    """
    counted = docs.select("doc_id", "source", word_count("text").alias("size"))
    sizes = stored(counted, "mix-sizes")
    targets = stored(source_targets(sizes), "mix-targets")
    smallest = targets.where("target > 0").agg(F.min("target")).first()[0] or 0
    block = max(1, min(block, int(smallest / LEAST_BLOCKS)))
    parts = F.ceil(F.greatest(F.col("source_size") / shard_words, F.col("source_rows") / SHARD_ROWS, F.lit(1.0)))
    shard = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), parts.cast("long"))

    def dealt(rows: DataFrame) -> DataFrame:
        numbered = targets.withColumnRenamed("source", "target_source")
        return (rows.join(numbered, F.col("source").eqNullSafe(F.col("target_source")))
                .withColumn("shard", shard).drop("target_source", "source_rows"))

    per_source = (targets.select("source_no", "source_size", "target").groupBy()
                  .applyInPandas(lambda rows: _blocks_per_source(rows, block),
                                  "source_no int, source_blocks long"))
    per_shard = dealt(sizes).groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = stored(per_shard.join(per_source, "source_no").groupBy("source_no")
                    .applyInPandas(lambda rows: _blocks_per_shard(rows, block),
                                   "source_no int, shard long, shard_size long, blocks long"),
                    "mix-quotas")

    rows = sizes
    if keep_rows:
        rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("row"))
    line = Window.partitionBy("source_no", "shard").orderBy(F.xxhash64("doc_id", F.lit(SEED + 1)), "doc_id", "size")
    placed = (dealt(rows).join(quotas, ["source_no", "shard"])
              .withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("begin", F.col("end") - F.col("size")))
    length = F.greatest("shard_size", F.lit(1))
    quota = F.least(F.col("blocks") * block, F.col("shard_size") * MOST_REPEATS)
    rounds = F.floor(quota / length)
    start = F.pmod(F.xxhash64("source_no", "shard", F.lit(SEED + 2)), F.ceil(length / block)) * block
    placed = (placed.withColumn("rounds", rounds).withColumn("start", start)
              .withColumn("stop", F.col("start") + quota - F.col("rounds") * length))

    def part(shift) -> F.Column:
        begin = F.greatest(F.col("begin"), F.col("start") - shift) - F.col("begin")
        end = F.least(F.col("end"), F.col("stop") - shift) - F.col("begin")
        return F.struct(begin.cast("long").alias("begin"), end.cast("long").alias("end"))

    whole = F.struct(F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"))
    ranges = F.filter(F.concat(F.array_repeat(whole, F.col("rounds").cast("int")),
                               F.array(part(F.lit(0)), part(F.col("shard_size")))),
                      lambda r: r["end"] > r["begin"])
    taken = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return (placed.withColumn("ranges", ranges).withColumn("taken", taken)
            .select("doc_id", "size", "source_size", "target", "taken", "ranges", *["row"] * keep_rows))


def mixed_documents(docs: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: one row per range taken, with the columns of ``docs``.

    A document taken twice comes twice.  A document that is cut keeps the
    words of its range and the blanks between them.
    """
    taken = mix(docs, keep_rows=True, block=block).select("size", "row", F.explode("ranges").alias("range"))
    begins_word = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
    pieces = F.split(F.regexp_replace(whole_text("row.text"), r"^[\x20\x09-\x0D]+", ""), begins_word)
    cut = F.array_join(F.slice(pieces, (F.col("range.begin") + 1).cast("int"),
                               (F.col("range.end") - F.col("range.begin")).cast("int")), "")
    all_of_it = F.col("range.end") - F.col("range.begin") == F.col("size")
    text = F.when(all_of_it, F.col("row.text")).otherwise(cut)
    return taken.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
