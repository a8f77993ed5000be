"""Which exit-lane lines an hourly stream would drop as late, and how many at each lateness allowance.

Within a file, in line order, event time advances after every taking-part
line (valid fields 0, 3 and 4, lane 4).  A line is late when some earlier
taking-part line of the same file already reached the end of its hour
window.  That is a running maximum over each file.

A running maximum over one long file would put the whole file in one task,
so the order is cut into chunks of ``chunk_lines`` line numbers: a small
per-chunk maximum table is prefix-maxed per file, and the running maximum
inside a chunk is a window over at most ``chunk_lines`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneflow.operators.filters import EXIT_LANE
from laneflow.sources.lines import EXIT_FIELDS, typed_lines
from laneflow.sources.storage import stored

HOUR = 3600


def late_exit_lines(lines: DataFrame, window_seconds: int = HOUR,
                    chunk_lines: int = 1 << 16) -> DataFrame:
    """``file_name, line_no, time`` of every late taking-part line."""
    parts = stored(typed_lines(lines, EXIT_FIELDS)
                   .where(F.col("ok") & (F.col("lane") == EXIT_LANE))
                   .select("file_name", "line_no", "time",
                           F.floor(F.col("line_no") / chunk_lines).alias("_chunk")), "exit-lines")
    chunk_max = parts.groupBy("file_name", "_chunk").agg(F.max("time").alias("_chunk_max"))
    earlier_chunks = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    chunk_prior = chunk_max.select("file_name", "_chunk",
                                   F.max("_chunk_max").over(earlier_chunks).alias("_prior"))
    earlier_lines = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1)
    within = parts.withColumn("_within", F.max("time").over(earlier_lines))
    joined = within.join(chunk_prior, ["file_name", "_chunk"])
    seen = F.greatest(F.col("_prior"), F.col("_within"))
    window_end = (F.floor(F.col("time") / window_seconds) + 1) * window_seconds
    return joined.where(seen >= window_end).select("file_name", "line_no", "time")


def lateness_allowances(arrivals: DataFrame, window_seconds: int = HOUR, step: int = 60) -> DataFrame:
    """How many exit-lane reports need each lateness allowance, and how many a stream with it still drops.

    ``arrivals`` is one feed of lines with their second of arrival, ``arrived,
    value``.  A report needs as much allowance as the feed was ahead of the end
    of its hour before its second of arrival, rounded up to the next ``step``
    beyond.  Lines are first summed up per second and hour; only these rows, a
    few per second of the feed, are put in one order.
    """
    reports = typed_lines(arrivals, EXIT_FIELDS, keep=("arrived",)).where(F.col("ok") & (F.col("lane") == EXIT_LANE))
    hour_end = (F.floor(F.col("time") / window_seconds) + 1) * window_seconds
    seconds = reports.groupBy("arrived", hour_end.alias("_end")).agg(
        F.count("*").alias("_n"), F.max("time").alias("_latest"))
    before = Window.orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1)
    ahead = F.max("_latest").over(before) - F.col("_end")
    needed = F.when(ahead >= 0, (F.floor(ahead / step) + 1) * step).otherwise(0)
    counts = seconds.select("_n", needed.cast("long").alias("allowance_seconds")).groupBy("allowance_seconds").agg(
        F.sum("_n").alias("report_count"))
    larger = Window.orderBy(F.desc("allowance_seconds")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("dropped_count", F.coalesce(F.sum("report_count").over(larger), F.lit(0)))
