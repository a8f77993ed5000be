-- Eastbound passages of segments 2 to 7 whose distance over elapsed time exceeds 60 mph.
WITH kept AS (
  SELECT vid, xway, "time", seg, pos FROM position_reports
  WHERE dir = 0 AND seg BETWEEN 2 AND 7 AND pos IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN "time" - lag("time") OVER w > 60 THEN 1 ELSE 0 END AS begins
  FROM kept WINDOW w AS (PARTITION BY vid, xway ORDER BY "time")),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY vid, xway ORDER BY "time"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked),
ends AS (
  SELECT *, min("time") OVER r AS first_time, max("time") OVER r AS last_time
  FROM numbered WINDOW r AS (PARTITION BY vid, xway, run)),
passages AS (
  SELECT vid, xway, first_time, last_time,
         max(pos) FILTER (WHERE "time" = last_time) - min(pos) FILTER (WHERE "time" = first_time) AS feet
  FROM ends WHERE last_time > first_time
  GROUP BY vid, xway, first_time, last_time
  HAVING bool_or("time" = first_time AND seg = 2) AND bool_or("time" = last_time AND seg = 7))
SELECT vid, xway, first_time, last_time,
       CAST(15 * feet // (22 * (last_time - first_time)) AS INTEGER) AS avg_spd
FROM passages WHERE 15 * feet // (22 * (last_time - first_time)) > 60
