"""Windowed analytics over highway vehicle position reports, built on Spark.

The package turns position reports (one row per vehicle report: time, vehicle,
speed, expressway, lane, direction, segment, position) into hourly and
windowed traffic results: exit-lane counts, speeder lists, per-vehicle segment
averages and fastest vehicles, plus ingest, audit, CSV and streaming jobs
around them.  Every job is a DataFrame plan; Catalyst and Tungsten pick the
physical strategy.

Layout:

* ``functions`` - column expressions: field validation, truncated means,
  order-preserving packed keys, id-list formatting, time buckets.
* ``sources`` - table, text and CSV readers and writers, line ingest.
* ``operators`` - filters and windowed aggregates as DataFrame -> DataFrame.
* ``plans`` - end-to-end queries over a folder of tables and the
  command-line style jobs.
* ``streaming`` - the same operators run as Structured Streaming queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
