"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneflow.sources.storage import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    The copy cuts the lineage and survives lost executors.  Its size is known
    to Spark, which broadcasts it in joins only while it is small.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Files whose numbers are sent to all tasks at most.
MOST_FILES = 1 << 20


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """``df`` as ``row_key, row``: a number of its own for every row, and the row itself.

    Ids may repeat or be missing; only these keys tell all rows apart, and they
    stay the same however often the result is read.  In a table read straight
    from files, a row's file and place there name it.  Any other is stored.
    """
    files = df.inputFiles() if df._jdf.queryExecution().analyzed().children().isEmpty() else []
    if not 0 < len(files) <= MOST_FILES:
        return stored(df.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")), name)
    numbers = stored(df.select("_metadata.file_path").distinct().select(
        "file_path", F.row_number().over(Window.orderBy("file_path")).cast("long").alias("number")), "file-numbers")
    rows = df.select(F.struct("*").alias("row"), "_metadata.file_path", "_metadata.row_index")
    return rows.join(F.broadcast(numbers), "file_path").select(
        (F.shiftleft("number", 40) + F.col("row_index")).alias("row_key"), "row")


#: Bitmaps of row keys that are sent to all tasks at most; each takes 4 KB and covers 32,768 keys of one task.
MOST_BITMAPS = 1 << 15


def only_rows(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``keyed`` (see ``with_row_keys``) whose ``row_key`` is in ``kept``.

    The keys become bitmaps, a bit per row, which are sent to where the rows
    are.  Rows are shuffled only if there are more than ``MOST_BITMAPS``.
    """
    key = F.col("row_key") + 1  # bitmaps begin with 1
    bitmaps = stored(kept.groupBy(F.bitmap_bucket_number(key).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits")), "kept-rows")
    place = F.bitmap_bit_position(key)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    few = bitmaps.count() <= MOST_BITMAPS
    rows = keyed.withColumn("bucket", F.bitmap_bucket_number(key)).join(
        F.broadcast(bitmaps) if few else bitmaps, "bucket")
    return rows.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(keyed.columns)


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``rank`` (1, 2, 3, ... in the given order) and ``total``, its number of rows.

    Rows are sorted into ranges that Spark deals to many tasks and numbered
    within each.  Only one count per range is added up in one place and sent to
    all tasks; there are at most ``spark.sql.shuffle.partitions`` ranges.
    Equal rows may be split among ranges.
    """
    place = F.monotonically_increasing_id()
    placed = stored(df.withColumn("spread", F.rand(1)).orderBy(*order, "spread").drop("spread")
                    .withColumn("place", place), "ranks")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes = sizes.select("part", before.alias("before"), F.sum("size").over(Window.partitionBy()).alias("total"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (placed.withColumn("part", part).join(F.broadcast(sizes), "part")
            .withColumn("rank", rank).drop("part", "place", "before"))
