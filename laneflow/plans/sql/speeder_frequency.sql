-- Speeding windows per (vid, xway) with the top average and earliest first time.
SELECT vid, xway, count(*) AS speeding_windows, CAST(max(avg_spd) AS INTEGER) AS top_avg_spd,
       CAST(min(first_time) AS INTEGER) AS first_time
FROM (SELECT floor("time" / 1800) AS w, vid, xway, min("time") AS first_time,
             sum(spd) // count(*) AS avg_spd
      FROM position_reports
      WHERE dir = 0 AND seg BETWEEN 2 AND 7
      GROUP BY w, vid, xway)
WHERE avg_spd > 60
GROUP BY vid, xway
