"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For every key in ``a`` or ``b``: ``key`` and ``component``, the smallest key it is linked with.

    Alternates two steps until nothing changes: every key links its larger
    neighbours to its smallest one, then its smaller neighbours.  That turns
    each component into a star after about log(keys) rounds.  A key with very
    many neighbours is only ever joined with its one smallest, so the join can
    split it among tasks.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both, F.col("b") > F.col("a"))
        edges = stored(_to_smallest(edges, F.lit(True)), "links")
    members = edges.select(F.col("a").alias("key"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("key"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)


def _to_smallest(edges: DataFrame, moved) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that are ``moved``, and ``a`` itself, to the smallest of all."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    neighbours = edges.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = smallest.select("a", F.col("root").alias("b"))
    return neighbours.unionByName(own).where("a <> b").distinct()
