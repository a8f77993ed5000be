-- Hourly exit-lane report counts per expressway.
SELECT CAST(min("time") AS INTEGER) AS first_time, xway, CAST(4 AS INTEGER) AS lane,
       count(*) AS report_count
FROM position_reports
WHERE lane = 4
GROUP BY floor("time" / 3600), xway
