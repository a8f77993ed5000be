"""A Spark session configured for the report jobs.

Defaults favour large inputs: adaptive execution re-plans joins and
partition counts at run time, splits skewed shuffle partitions, and
coalesces small ones; streaming state is kept in RocksDB with changelog
checkpoints.  Everything can be overridden.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming window state lives in RocksDB on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "laneflow", master: str | None = None,
                  **overrides: str) -> SparkSession:
    """Get or create a session with the defaults above plus ``overrides``.

    Override keys use underscores for dots, e.g.
    ``build_session(spark_sql_shuffle_partitions="2000")``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    settings.update({k.replace("_", "."): v for k, v in overrides.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
