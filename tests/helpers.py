from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

from laneflow.sources.tables import REPORT_SCHEMA

TABLES = ("position_reports", "report_lines", "line_arrivals", "speed_checks", "segment_checks")


def rows(df: DataFrame) -> Counter:
    """The result as a multiset of tuples."""
    return Counter(tuple(r) for r in df.collect())


def reports_df(spark: SparkSession, data) -> DataFrame:
    return spark.createDataFrame(list(data), REPORT_SCHEMA)


def parse_csv_rows(text: str) -> list[tuple]:
    return [tuple(int(x) for x in line.split(",")) for line in text.strip().splitlines()]


def duckdb_over(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(r) for r in con.sql(sql).fetchall())
