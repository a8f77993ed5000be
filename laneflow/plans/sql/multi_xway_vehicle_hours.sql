-- Vehicle-hours whose reports span at least two expressways.
SELECT CAST(floor("time" / 3600) * 3600 AS INTEGER) AS window_start, vid,
       count(DISTINCT xway) AS xway_count, first(xway ORDER BY "time", xway) AS first_xway,
       count(*) AS report_count
FROM position_reports
GROUP BY floor("time" / 3600), vid
HAVING count(DISTINCT xway) >= 2
