"""Where jobs put intermediate and round-trip output.

Jobs that write a folder and read it back, or run a streaming query to
completion, work under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  Only a local
session without that setting gets a private temporary folder; on a cluster a
missing setting is an error, since a machine-local folder is not visible to
other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set for a local session if missing."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or configured or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="laneflow-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared root."""
    return f"{shared_root(spark)}/laneflow/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    The copy cuts the lineage and survives lost executors.  Its size is known
    to Spark, which broadcasts it in joins only while it is small.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_new(spark: SparkSession, *paths: str | None) -> None:
    """Fail if any of the outputs exists, before a job writes the first of them."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for path in filter(None, paths):
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        if hpath.getFileSystem(conf).exists(hpath):
            raise FileExistsError(f"output {path} exists")
