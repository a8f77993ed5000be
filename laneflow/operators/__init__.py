"""Filters and windowed aggregates over position reports.

Each operator is a ``DataFrame -> DataFrame`` function.  Windowed operators
take a bucket strategy (batch by default, see ``laneflow.functions.time``) and
an optional list of extra grouping columns, ``by``, that scopes the whole
computation: a raw file name for per-run results, a parameter-set id for
all-checks results, or the segment for all-segment results.
"""
