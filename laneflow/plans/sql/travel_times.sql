-- Median time from when a trip reaches a segment to when it reaches one ahead.
WITH marked AS (
  SELECT *, CASE WHEN "time" - lag("time") OVER w > 60 THEN 1 ELSE 0 END AS begins
  FROM position_reports
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY "time")),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY vid, xway, dir ORDER BY "time"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked),
reached AS (
  SELECT vid, xway, dir, run, seg, min("time") AS t FROM numbered GROUP BY vid, xway, dir, run, seg)
SELECT a.xway, a.dir, a.seg AS from_seg, b.seg AS to_seg, CAST(3600 * floor(a.t / 3600) AS INTEGER) AS window_start,
       count(*) AS trip_count, quantile_disc(b.t - a.t, 0.5) AS median_seconds
FROM reached a JOIN reached b
  ON a.vid = b.vid AND a.xway = b.xway AND a.dir = b.dir AND a.run = b.run AND b.t > a.t
 AND CASE WHEN a.dir = 0 THEN b.seg > a.seg ELSE b.seg < a.seg END
GROUP BY a.xway, a.dir, from_seg, to_seg, window_start
