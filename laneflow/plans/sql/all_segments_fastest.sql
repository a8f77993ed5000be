-- Fastest vehicle per (segment, hour, xway).
SELECT seg, CAST(w * 3600 AS INTEGER) AS window_start, xway,
       first(vid ORDER BY avg_spd DESC, vid) AS vid, CAST(max(avg_spd) AS INTEGER) AS avg_spd
FROM (SELECT seg, floor("time" / 3600) AS w, vid, first(xway ORDER BY "time", xway) AS xway,
             sum(spd) // count(*) AS avg_spd
      FROM position_reports
      GROUP BY seg, w, vid)
GROUP BY seg, w, xway
