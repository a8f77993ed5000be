-- Lines of both segment outputs written as headerless CSV, tagged by output.
WITH hours AS (SELECT floor("time" / 3600) AS w, vid, first(xway ORDER BY "time", xway) AS xway,
                      sum(spd) // count(*) AS avg_spd
               FROM position_reports WHERE seg = 5 GROUP BY w, vid)
SELECT 'speeds' AS output, vid || ',' || xway || ',' || avg_spd AS line FROM hours
UNION ALL
SELECT 'fastest' AS output,
       first(vid ORDER BY avg_spd DESC, vid) || ',' || xway || ',' || max(avg_spd) AS line
FROM hours GROUP BY w, xway
