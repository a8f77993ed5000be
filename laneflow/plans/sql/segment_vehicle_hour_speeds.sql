-- Per (hour, vid) on segment 5: first expressway, truncated mean and first time.
SELECT vid, first(xway ORDER BY "time", xway) AS xway,
       CAST(sum(spd) // count(*) AS INTEGER) AS avg_spd, CAST(min("time") AS INTEGER) AS first_time
FROM position_reports
WHERE seg = 5
GROUP BY floor("time" / 3600), vid
