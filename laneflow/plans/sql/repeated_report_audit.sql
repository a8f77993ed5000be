-- Reports occurring more than once (null pos equal to null pos), with their copies.
SELECT "time", vid, spd, xway, lane, dir, seg, pos, count(*) AS copies
FROM position_reports
GROUP BY "time", vid, spd, xway, lane, dir, seg, pos
HAVING count(*) > 1
