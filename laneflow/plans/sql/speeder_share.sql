-- Vehicles seen and vehicles above 60 per 30-minute window and xway on the stretch.
SELECT CAST(min(first_time) AS INTEGER) AS first_time, xway, count(*) AS vehicle_count,
       count(*) FILTER (WHERE avg_spd > 60) AS speeder_count
FROM (SELECT floor("time" / 1800) AS w, vid, xway, min("time") AS first_time,
             sum(spd) // count(*) AS avg_spd
      FROM position_reports
      WHERE dir = 0 AND seg BETWEEN 2 AND 7
      GROUP BY w, vid, xway)
GROUP BY w, xway
