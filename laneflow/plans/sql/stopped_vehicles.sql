-- Runs of reports of one position without a gap of over 60 seconds, and who else stood in the segment.
WITH seconds AS (
  SELECT DISTINCT vid, xway, dir, seg, pos, "time" FROM position_reports WHERE pos IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN "time" - lag("time") OVER w > 60 THEN 1 ELSE 0 END AS begins
  FROM seconds WINDOW w AS (PARTITION BY vid, xway, dir, seg, pos ORDER BY "time")),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY "time") AS run FROM marked),
stops AS (
  SELECT vid, xway, dir, seg, pos, min("time") AS start_time, max("time") AS end_time
  FROM numbered GROUP BY vid, xway, dir, seg, pos, run HAVING count(*) > 1)
SELECT s.vid, s.xway, s.dir, s.seg, s.pos, s.start_time, s.end_time, count(DISTINCT o.vid) AS other_vehicles
FROM stops s
LEFT JOIN stops o ON o.xway = s.xway AND o.dir = s.dir AND o.seg = s.seg AND o.vid <> s.vid
                  AND o.start_time <= s.end_time AND s.start_time <= o.end_time
GROUP BY ALL
