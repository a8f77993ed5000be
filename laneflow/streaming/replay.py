"""Running a streaming query over bounded input to the end.

A tumbling window is emitted in append mode only once the watermark passes
its end, and the watermark only moves with newer events.  A finished input
therefore leaves its last windows open.  A bounded replay closes them with an
end-of-input marker: one extra row, unioned in after the operator's filter,
whose event time lies beyond every real report.  It advances the watermark
past every real window; its own window never closes, so it never reaches the
output.  Never send a marker to a live stream: the checkpoint keeps its
watermark for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from laneflow.sources.tables import REPORT_SCHEMA

# Event time of the end-of-input marker: the largest 32-bit report time.
END_OF_INPUT_TIME = 2147483647


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def make_folder(spark: SparkSession, path: str) -> None:
    """Make an empty folder, unless it exists, so that a stream can read it before the first file arrives."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def _is_written(spark: SparkSession, path: str) -> bool:
    """Whether a writer has committed its output at ``path``; leftovers of an unfinished one do not count."""
    fs, hpath = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(hpath)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The source lists a folder; a single file is named with a glob that
    matches only itself.
    """
    if _is_file(spark, path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def report_stream(spark: SparkSession, path: str, schema: str = REPORT_SCHEMA,
                  max_files_per_trigger: int | None = None,
                  max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``path`` read as a stream, oldest file first.

    Each micro-batch takes whole files up to one of the limits.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _marker_value(field: T.StructField):
    if field.name == "time":
        return END_OF_INPUT_TIME
    if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return 1
    if isinstance(field.dataType, T.StringType):
        return ""
    if isinstance(field.dataType, T.BooleanType):
        return False
    return None


class EndOfInput:
    """The end-of-input marker stream for a filtered stream.

    Called with the filtered stream, it returns a one-row parquet source
    with the same schema under ``folder``, which belongs to one replay alone.
    The source stays empty until :meth:`close` is called, which lets a query
    run, or restart from its checkpoint with the same plan, and only then be
    closed.  A marker present from the start would be read in the
    first micro-batch and make every later report late.  Numeric columns other
    than ``time`` hold 1, which keeps per-row window lengths valid.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/marker"
        self.schema: T.StructType | None = None

    def __call__(self, stream: DataFrame) -> DataFrame:
        self.schema = stream.schema
        make_folder(self.spark, self.path)
        return self.spark.readStream.schema(self.schema).parquet(self.path)

    def close(self) -> None:
        """Write the marker row; later micro-batches close every window."""
        if self.schema is None:
            raise RuntimeError("the marker stream has not been built yet")
        if _is_written(self.spark, self.path):
            return
        row = tuple(_marker_value(f) for f in self.schema.fields)
        self.spark.createDataFrame([row], self.schema).coalesce(1).write.mode(
            "append").parquet(self.path)


def start_to_files(result: DataFrame, output_path: str, checkpoint_path: str,
                   fmt: str = "parquet", available_now: bool = True,
                   query_name: str | None = None,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Start ``result`` in append mode into a file sink with a checkpoint.

    ``state_partitions`` sets the shuffle partitions, and so the number of
    state stores, that a new checkpoint records; a restarted query keeps the
    number its checkpoint holds.  The session setting is left unchanged.
    """
    writer = (result.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", output_path))
    if fmt == "csv":
        writer = (writer.option("header", False)
                  .option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if state_partitions is None:
        return writer.start()
    conf = result.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for every query to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")


def rows_dropped_as_late(query: StreamingQuery) -> int:
    """Rows that the windowed aggregates of a query dropped as late, in the micro-batches it still reports.

    They are counted after partial aggregation, so at least as many reports were
    late.  Spark keeps ``spark.sql.streaming.numRecentProgressUpdates`` batches.
    """
    return sum(operator.numRowsDroppedByWatermark for progress in query.recentProgress
               for operator in progress.stateOperators)


def run_to_end(query: StreamingQuery, marker: EndOfInput) -> None:
    """Let a running query process all available input, then the end-of-input marker.

    The query is started once, without ``available_now``.  The marker is written
    only when all input has been processed, so it makes no report late, and the
    watermark it brings closes every window left open.
    """
    try:
        query.processAllAvailable()
        marker.close()
        query.processAllAvailable()
    finally:
        query.stop()
