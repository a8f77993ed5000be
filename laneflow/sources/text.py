"""Raw report files as text lines with file name and line number.

Spark's text reader gives lines but not their numbers.  Numbering is done
without sending a file through one task: each input split is numbered
locally (``monotonically_increasing_id`` counts rows within a partition, and
a split lies inside one partition), then a small per-split table of line
counts is prefix-summed per file to get each split's first line number.  That
table is broadcast while the number of splits is bounded, so that lines stay
where they are read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _name_below(path: str) -> Column:
    """The file's path below ``path``, or below its part without wildcards."""
    fixed = re.split(r"[*?\[{]", path)[0]
    root = path.rstrip("/") + "/" if fixed == path else fixed[:fixed.rfind("/") + 1]
    root = F.lit(root.replace("%", "%25").replace(" ", "%20"))
    file = F.col("_metadata.file_path")
    below = F.substr(file, F.position(root, file) + F.length(root))
    return F.when(F.contains(file, root), below).otherwise(F.col("_metadata.file_name"))


#: Splits whose line counts may be broadcast; each takes about the length of its file's path.
MAX_BROADCAST_SPLITS = 100_000


def _most_splits(text: DataFrame) -> int:
    """A bound on the number of splits in which Spark reads ``text``, from the sizes of its files."""
    spark = text.sparkSession
    size_of = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    smallest = min(size_of(spark.conf.get(f"spark.sql.files.{name}"))
                   for name in ("maxPartitionBytes", "openCostInBytes"))
    size = int(text._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return len(text.inputFiles()) + size // max(smallest, 1)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, value`` for every line of the files at ``path``.

    ``file_name`` is the file's path below the folder read, so that equal names
    in different folders stay apart.  ``line_no`` counts from 1 and a blank line
    is the empty string.
    """
    text = spark.read.text(path)
    raw = text.select(
        F.col("_metadata.file_path").alias("_path"),
        _name_below(path).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value")
    splits = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if _most_splits(text) <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    numbered = raw.join(splits, ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + (F.col("_row") - F.col("_first_row")) + 1).cast("int")
        .alias("line_no"),
        "value")


def text_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """The same columns as :func:`read_text_lines` for every file that appears in the folder ``path``.

    A stream cannot number the lines of a file that several tasks read, so each
    file is one row until its lines are numbered.  A file must therefore fit into
    a task's memory and hold less than 1 GB; larger ones go through the batch load.
    """
    files = spark.readStream.text(path, wholetext=True)
    lines = F.split(F.regexp_replace("value", r"(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n", -1)
    return (files.where("value <> ''").select(_name_below(path).alias("file_name"), F.posexplode(lines).alias("at", "value"))
            .select("file_name", (F.col("at") + 1).alias("line_no"), "value"))
