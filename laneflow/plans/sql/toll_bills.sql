-- Ten cents for each segment of a trip, and one for each vehicle there in the minute before.
WITH marked AS (
  SELECT *, CASE WHEN "time" - lag("time") OVER w > 60 THEN 1 ELSE 0 END AS begins
  FROM position_reports
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY "time")),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY vid, xway, dir ORDER BY "time"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked),
reached AS (
  SELECT vid, xway, dir, run, seg, min("time") AS t FROM numbered GROUP BY vid, xway, dir, run, seg),
traffic AS (
  SELECT xway, dir, seg, floor("time" / 60) AS m, count(DISTINCT vid) AS vehicles
  FROM position_reports GROUP BY xway, dir, seg, m)
SELECT vid, r.xway, count(*) AS segment_count, CAST(sum(10 + coalesce(vehicles, 0)) AS BIGINT) AS toll_cents
FROM reached r LEFT JOIN traffic c
  ON c.xway = r.xway AND c.dir = r.dir AND c.seg = r.seg AND c.m = floor(r.t / 60) - 1
GROUP BY vid, r.xway
