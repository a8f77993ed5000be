-- Eastbound reports on segments 2 to 7.
SELECT "time", vid, spd, xway, dir, seg
FROM position_reports
WHERE dir = 0 AND seg BETWEEN 2 AND 7
