-- Hourly summary per expressway.
SELECT xway, CAST(floor("time" / 3600) * 3600 AS INTEGER) AS window_start,
       count(*) AS report_count, count(DISTINCT vid) AS vehicle_count,
       count(*) FILTER (WHERE lane = 4) AS exit_reports, min(spd) AS min_spd, max(spd) AS max_spd,
       CAST(sum(spd) // count(*) AS INTEGER) AS avg_spd
FROM position_reports
GROUP BY xway, floor("time" / 3600)
