"""Reference SQL (DuckDB dialect) stating what each batch query returns.

Queries over ``position_reports`` and the check tables are ``NAME.sql`` files
in this folder.  Queries over raw ``report_lines`` share a parsing step that
needs the table of Unicode decimal digits, so their SQL is built here from
the same rule the Spark code uses.  Every statement reads views named like
the tables and uses the standard parameters of ``laneflow.plans.queries``.
"""

from __future__ import annotations

from importlib import resources

from laneflow.functions.fields import ASCII_DIGITS, UNICODE_DIGITS


def _field(i: int) -> str:
    piece = f"p[{i + 1}]"
    return (f"CASE WHEN regexp_full_match({piece}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({piece} AS INTEGER) END AS f{i}")


# Every report line with the typed value of fields 0 to 7, null where invalid.
PARSED_LINES = (
    "parsed AS (SELECT file_name, line_no, value, "
    + ", ".join(_field(i) for i in range(8))
    + f" FROM (SELECT *, string_split(translate(value, '{UNICODE_DIGITS}', '{ASCII_DIGITS}'),"
    " ',') AS p FROM report_lines)), "
    "checked AS (SELECT *, "
    "f0 IS NOT NULL AND f3 IS NOT NULL AND f4 IS NOT NULL AS exit_ok, "
    "f0 IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL "
    "AND f5 IS NOT NULL AND f6 IS NOT NULL AS speeder_ok, "
    "f0 IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL "
    "AND f6 IS NOT NULL AS segment_ok, "
    "f0 IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL "
    "AND f4 IS NOT NULL AND f5 IS NOT NULL AND f6 IS NOT NULL AS report_ok FROM parsed)"
)

REPORT_LINE_CHECK = f"""WITH {PARSED_LINES}
SELECT file_name, line_no, exit_ok, speeder_ok, segment_ok FROM checked"""

REPORT_INGEST = f"""WITH {PARSED_LINES}
SELECT file_name, line_no, f0 AS "time", f1 AS vid, f2 AS spd, f3 AS xway, f4 AS lane,
       f5 AS dir, f6 AS seg, f7 AS pos
FROM checked WHERE report_ok"""

REPORT_QUARANTINE = f"""WITH {PARSED_LINES}
SELECT file_name, line_no, value FROM checked WHERE NOT report_ok"""

REPORT_FILE_AUDIT = f"""WITH {PARSED_LINES}
SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE NOT report_ok) AS rejected_lines,
       bool_and(exit_ok) AS exit_run_ok, bool_and(speeder_ok) AS speeder_run_ok,
       bool_and(segment_ok) AS segment_run_ok
FROM checked GROUP BY file_name"""

INGESTED_EXIT_COUNTS = f"""WITH {PARSED_LINES}
SELECT file_name, CAST(min(f0) AS INTEGER) AS first_time, f3 AS xway, CAST(4 AS INTEGER) AS lane,
       count(*) AS report_count
FROM checked WHERE report_ok AND f4 = 4
GROUP BY file_name, floor(f0 / 3600), f3"""

EXIT_COUNTS_RUN = f"""WITH {PARSED_LINES},
passing AS (SELECT file_name FROM checked GROUP BY file_name HAVING bool_and(exit_ok))
SELECT file_name, CAST(min(f0) AS INTEGER) AS first_time, f3 AS xway, CAST(4 AS INTEGER) AS lane,
       count(*) AS report_count
FROM checked WHERE f4 = 4 AND file_name IN (SELECT file_name FROM passing)
GROUP BY file_name, floor(f0 / 3600), f3"""

SPEEDER_REPORT_RUN = f"""WITH {PARSED_LINES},
passing AS (SELECT file_name FROM checked GROUP BY file_name HAVING bool_and(speeder_ok)),
stage1 AS (SELECT file_name, floor(f0 / 1800) AS w, f1 AS vid, f3 AS xway, min(f0) AS first_time,
                  sum(f2) // count(*) AS avg_spd
           FROM checked
           WHERE f5 = 0 AND f6 BETWEEN 2 AND 7 AND file_name IN (SELECT file_name FROM passing)
           GROUP BY file_name, w, vid, xway)
SELECT file_name, CAST(min(first_time) AS INTEGER) AS first_time, xway, count(*) AS vehicle_count,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY vid) || ' ]' AS vids
FROM stage1 WHERE avg_spd > 60
GROUP BY file_name, w, xway"""

_SEGMENT_HOURS_RUN = f"""WITH {PARSED_LINES},
passing AS (SELECT file_name FROM checked GROUP BY file_name HAVING bool_and(segment_ok)),
hours AS (SELECT file_name, floor(f0 / 3600) AS w, f1 AS vid,
                 first(f3 ORDER BY f0, f3) AS xway, sum(f2) // count(*) AS avg_spd
          FROM checked
          WHERE f6 = 5 AND file_name IN (SELECT file_name FROM passing)
          GROUP BY file_name, w, vid)"""

SEGMENT_SPEEDS_RUN = f"""{_SEGMENT_HOURS_RUN}
SELECT file_name, vid, xway, CAST(avg_spd AS INTEGER) AS avg_spd FROM hours"""

SEGMENT_FASTEST_RUN = f"""{_SEGMENT_HOURS_RUN}
SELECT file_name, first(vid ORDER BY avg_spd DESC, vid) AS vid, xway,
       CAST(max(avg_spd) AS INTEGER) AS avg_spd
FROM hours GROUP BY file_name, w, xway"""

LATE_LINE_AUDIT = f"""WITH {PARSED_LINES},
taking AS (SELECT file_name, line_no, f0 AS "time" FROM checked WHERE exit_ok AND f4 = 4),
seen AS (SELECT *, max("time") OVER (PARTITION BY file_name ORDER BY line_no
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
         FROM taking)
SELECT file_name, line_no, "time" FROM seen
WHERE prior >= (floor("time" / 3600) + 1) * 3600"""

LATENESS_ALLOWANCES = f"""WITH pieces AS (
  SELECT arrived, string_split(translate(value, '{UNICODE_DIGITS}', '{ASCII_DIGITS}'), ',') AS p FROM line_arrivals),
fields AS (SELECT arrived, {_field(0)}, {_field(3)}, {_field(4)} FROM pieces),
seen AS (SELECT (floor(f0 / 3600) + 1) * 3600 AS hour_end,
                max(f0) OVER (ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
         FROM fields WHERE f0 IS NOT NULL AND f3 IS NOT NULL AND f4 = 4),
needed AS (SELECT CASE WHEN latest >= hour_end THEN (floor((latest - hour_end) / 60) + 1) * 60 ELSE 0 END AS allowance
           FROM seen)
SELECT CAST(allowance AS BIGINT) AS allowance_seconds, count(*) AS report_count,
       CAST(sum(count(*)) OVER () - sum(count(*)) OVER (ORDER BY allowance) AS BIGINT) AS dropped_count
FROM needed GROUP BY allowance"""

LINE_SQL = {
    "report_line_check": REPORT_LINE_CHECK,
    "report_ingest": REPORT_INGEST,
    "report_quarantine": REPORT_QUARANTINE,
    "report_file_audit": REPORT_FILE_AUDIT,
    "ingested_exit_counts": INGESTED_EXIT_COUNTS,
    "exit_counts_run": EXIT_COUNTS_RUN,
    "speeder_report_run": SPEEDER_REPORT_RUN,
    "segment_speeds_run": SEGMENT_SPEEDS_RUN,
    "segment_fastest_run": SEGMENT_FASTEST_RUN,
    "late_line_audit": LATE_LINE_AUDIT,
    "lateness_allowances": LATENESS_ALLOWANCES,
}


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    if name in LINE_SQL:
        return LINE_SQL[name]
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    files = [p.name[:-4] for p in resources.files(__package__).iterdir()
             if p.name.endswith(".sql")]
    return sorted(set(files) | set(LINE_SQL))
