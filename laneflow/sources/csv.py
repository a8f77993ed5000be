"""Headerless CSV outputs, as the report jobs write them, and read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.sources.tables import REPORT_SCHEMA


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV into a new folder.

    Mode ``errorifexists`` refuses to overwrite an existing output.  Values
    are written exactly (no whitespace trimming) in plain decimal, with no
    quoting unless a value contains a comma or a quote.
    """
    (df.write.mode("errorifexists")
     .option("header", False)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The committed lines of a CSV output folder as ``line`` strings."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_trusted_reports(spark: SparkSession, path: str) -> DataFrame:
    """Headerless report CSV read by Spark's CSV reader, failing on a bad row.

    A fast path for files already known to be clean.  It is looser than the
    strict line rules of ``laneflow.sources.lines``: it skips blank lines,
    reads an empty field as null and tolerates spaces around numbers, so
    untrusted input should go through the strict load instead.
    """
    return (spark.read.schema(REPORT_SCHEMA).option("header", False)
            .option("mode", "FAILFAST").csv(path))
