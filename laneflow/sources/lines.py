"""Validation and typed load of raw report lines.

Each report job reads only some fields of a line and fails on a bad one:

* the exit count reads fields 0, 3 and 4 (time, xway, lane);
* the speeder report reads 0, 1, 2, 3, 5 and 6;
* the segment speeds read 0, 1, 2, 3 and 6.

The typed load accepts a line when fields 0 to 6 are valid, takes ``pos``
from field 7 when it is valid (else null) and ignores further fields.
Rejected lines go unchanged to a quarantine.  Validity rules are in
``laneflow.functions.fields``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneflow.functions.fields import FieldParser, line_fields
from laneflow.sources.storage import fresh_path, require_new

EXIT_FIELDS = (0, 3, 4)
SPEEDER_FIELDS = (0, 1, 2, 3, 5, 6)
SEGMENT_FIELDS = (0, 1, 2, 3, 6)
REPORT_FIELDS = (0, 1, 2, 3, 4, 5, 6)
FIELD_NAMES = ("time", "vid", "spd", "xway", "lane", "dir", "seg", "pos")

_PIECES = "_pieces"


def _split(lines: DataFrame) -> tuple[DataFrame, FieldParser]:
    # The split is materialized once per line and shared by every field test.
    return lines.withColumn(_PIECES, line_fields("value")), FieldParser(F.col(_PIECES))


def line_checks(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, exit_ok, speeder_ok, segment_ok`` per line."""
    split, p = _split(lines)
    return split.select("file_name", "line_no",
                        p.all_valid(EXIT_FIELDS).alias("exit_ok"),
                        p.all_valid(SPEEDER_FIELDS).alias("speeder_ok"),
                        p.all_valid(SEGMENT_FIELDS).alias("segment_ok"))


def typed_lines(lines: DataFrame, fields=REPORT_FIELDS, keep_value: bool = False,
                keep: Sequence[str] = ()) -> DataFrame:
    """Lines with ``ok`` (all ``fields`` valid) and the typed values of ``fields``.

    File name and line number stay, and so do the columns named in ``keep``.  Values are null where a field is invalid.  ``pos`` (field 7) is added,
    null unless valid, when every report field is requested.

    The parsed columns come out of a one-row generator (``inline``).  The
    optimizer pushes a filter through a projection by substituting the
    projected expressions into it, which would repeat the split once per
    field test; it does not push a filter on generated columns through the
    generator, so each line is parsed exactly once.
    """
    split, p = _split(lines)
    keep = [*(c for c in ("file_name", "line_no") if c in lines.columns), *keep]
    if keep_value:
        keep.append("value")
    parsed = [p.all_valid(fields).alias("ok")]
    parsed += [p.value(i).alias(FIELD_NAMES[i]) for i in fields]
    if tuple(fields) == REPORT_FIELDS:
        parsed.append(p.value(7).alias("pos"))
    return split.select(*keep, F.inline(F.array(F.struct(*parsed))))


def ingest_report_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (typed reports, quarantined lines).

    Both come from one shared parse; persist ``lines`` upstream when both are
    written, or use :func:`write_ingest`.
    """
    parsed = typed_lines(lines, REPORT_FIELDS, keep_value=True)
    accepted = parsed.where("ok").select("file_name", "line_no", *FIELD_NAMES)
    rejected = parsed.where(~F.col("ok")).select("file_name", "line_no", "value")
    return accepted, rejected


def accepted_reports(lines: DataFrame) -> DataFrame:
    """The typed load: lines whose fields 0 to 6 are valid, as reports."""
    return ingest_report_lines(lines)[0]


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines the typed load rejects, value unchanged."""
    return ingest_report_lines(lines)[1]


def ingested(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write all lines to a new table and return its (typed reports, quarantined lines).

    One job parses every line once and files it under ``accepted=true`` or
    ``accepted=false``; each side reads only its own files.
    """
    parsed = typed_lines(lines, REPORT_FIELDS, keep_value=True)
    kept = parsed.select("file_name", "line_no", *FIELD_NAMES, F.when(~F.col("ok"), F.col("value")).alias("value"),
                         F.col("ok").alias("accepted"))
    kept.write.partitionBy("accepted").parquet(path)
    table = lines.sparkSession.read.schema(kept.schema).parquet(path)
    return (table.where("accepted").select("file_name", "line_no", *FIELD_NAMES),
            table.where("not accepted").select("file_name", "line_no", "value"))


def write_ingest(lines: DataFrame, reports_path: str, quarantine_path: str) -> None:
    """Write the typed reports and the quarantine as two new parquet tables.

    The lines are parsed once, into a table in the shared folder from which
    both are written, so together every line lands in exactly one of them.  A
    failed task is retried by Spark and the output commit protocol keeps only
    one attempt's files.  An existing table is never overwritten, and if either
    exists, nothing is written.

    Reports are ranged and sorted by segment, then time, so that a job on a few
    segments skips most row groups by their statistics.  Ranges also cut by time,
    which splits a busy segment.
    """
    require_new(lines.sparkSession, reports_path, quarantine_path)
    accepted, rejected = ingested(lines, fresh_path(lines.sparkSession, "ingest"))
    in_order = accepted.repartitionByRange("seg", "time", "line_no").sortWithinPartitions("seg", "time")
    in_order.write.mode("errorifexists").parquet(reports_path)
    rejected.write.mode("errorifexists").parquet(quarantine_path)


def report_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: line count, rejected lines and whether each job's run passes."""
    split, p = _split(lines)
    return (split.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(~p.all_valid(REPORT_FIELDS)).alias("rejected_lines"),
                 F.bool_and(p.all_valid(EXIT_FIELDS)).alias("exit_run_ok"),
                 F.bool_and(p.all_valid(SPEEDER_FIELDS)).alias("speeder_run_ok"),
                 F.bool_and(p.all_valid(SEGMENT_FIELDS)).alias("segment_run_ok")))


def guarded_reports(lines: DataFrame, fields=REPORT_FIELDS) -> DataFrame:
    """Typed ``fields`` of every line; a line with any of them invalid raises.

    Every output column carries the same guard (all needed fields valid), so
    a bad line fails the query wherever its row is first used, even when a
    later filter would have dropped it.  This is the single-pass form of the
    check, for streams, where a separate validation pass is not possible.
    """
    split, p = _split(lines)
    ok = p.all_valid(fields)
    failure = F.raise_error(F.concat(F.lit("cannot parse report line: "), F.col("value")))
    guarded = [F.when(ok, p.value(i)).otherwise(failure).cast("int").alias(FIELD_NAMES[i])
               for i in fields]
    return split.select(*guarded)
