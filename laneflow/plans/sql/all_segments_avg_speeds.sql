-- Per (segment, hour, vid) truncated means over every segment.
SELECT seg, vid, CAST(min("time") AS INTEGER) AS first_time,
       first(xway ORDER BY "time", xway) AS xway, CAST(sum(spd) // count(*) AS INTEGER) AS avg_spd
FROM position_reports
GROUP BY seg, floor("time" / 3600), vid
