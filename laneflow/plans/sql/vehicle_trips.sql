-- Runs of a vehicle's reports on one side of an expressway without a gap of over 60 seconds.
WITH marked AS (
  SELECT *, CASE WHEN "time" - lag("time") OVER w > 60 THEN 1 ELSE 0 END AS begins
  FROM position_reports
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY "time")),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY vid, xway, dir ORDER BY "time"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked)
SELECT vid, xway, dir, min("time") AS start_time, max("time") AS end_time,
       first(seg ORDER BY "time", seg) AS entry_seg, first(seg ORDER BY "time" DESC, seg) AS exit_seg,
       count(*) AS report_count, CAST(sum(spd) // count(*) AS INTEGER) AS avg_spd,
       bool_or(lane = 4) AS exited
FROM numbered
GROUP BY vid, xway, dir, run
