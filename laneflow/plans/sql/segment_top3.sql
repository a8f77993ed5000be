-- The three fastest vehicle-hours per (hour, xway) on segment 5.
SELECT CAST(w * 3600 AS INTEGER) AS window_start, xway, CAST(rnk AS INTEGER) AS "rank", vid,
       CAST(avg_spd AS INTEGER) AS avg_spd
FROM (SELECT *, row_number() OVER (PARTITION BY w, xway ORDER BY avg_spd DESC, vid) AS rnk
      FROM (SELECT floor("time" / 3600) AS w, vid, first(xway ORDER BY "time", xway) AS xway,
                   sum(spd) // count(*) AS avg_spd
            FROM position_reports
            WHERE seg = 5
            GROUP BY w, vid))
WHERE rnk <= 3
