-- Hourly reports, distinct vehicles and truncated mean per (xway, dir, seg).
SELECT xway, dir, seg, CAST(floor("time" / 3600) * 3600 AS INTEGER) AS window_start,
       count(*) AS report_count, count(DISTINCT vid) AS vehicle_count,
       CAST(sum(spd) // count(*) AS INTEGER) AS avg_spd
FROM position_reports
GROUP BY xway, dir, seg, floor("time" / 3600)
