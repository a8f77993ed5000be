-- Reports with another vehicle standing at most four segments ahead within the last 30 seconds.
WITH located AS (SELECT DISTINCT "time", vid, xway, dir, seg, pos FROM position_reports WHERE pos IS NOT NULL),
standing AS (
  SELECT DISTINCT a."time" AS since, a.vid, a.xway, a.dir, a.seg
  FROM located a JOIN located b
    ON a.vid = b.vid AND a.xway = b.xway AND a.dir = b.dir AND a.seg = b.seg AND a.pos = b.pos
   AND a."time" - b."time" BETWEEN 1 AND 60)
SELECT DISTINCT r."time", r.vid, r.xway, r.dir, r.seg, s.seg AS hazard_seg
FROM position_reports r JOIN standing s
  ON r.xway = s.xway AND r.dir = s.dir AND r.vid <> s.vid AND r."time" - s.since BETWEEN 0 AND 30
 AND (s.seg - r.seg) * (1 - 2 * r.dir) BETWEEN 0 AND 4
