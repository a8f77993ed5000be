-- Speeders (truncated mean above 60, eastbound, segments 2 to 7) per 30-minute window and xway.
SELECT CAST(min(first_time) AS INTEGER) AS first_time, xway, count(*) AS vehicle_count,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY vid) || ' ]' AS vids
FROM (SELECT floor("time" / 1800) AS w, vid, xway, min("time") AS first_time,
             sum(spd) // count(*) AS avg_spd
      FROM position_reports
      WHERE dir = 0 AND seg BETWEEN 2 AND 7
      GROUP BY w, vid, xway)
WHERE avg_spd > 60
GROUP BY w, xway
