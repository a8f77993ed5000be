-- Highest hourly truncated mean per (hour, xway) on segment 5, lowest vid on ties.
SELECT first(vid ORDER BY avg_spd DESC, vid) AS vid, xway, CAST(max(avg_spd) AS INTEGER) AS avg_spd
FROM (SELECT floor("time" / 3600) AS w, vid, first(xway ORDER BY "time", xway) AS xway,
             sum(spd) // count(*) AS avg_spd
      FROM position_reports
      WHERE seg = 5
      GROUP BY w, vid)
GROUP BY w, xway
