-- Reports on segment 5.
SELECT "time", vid, spd, xway, seg FROM position_reports WHERE seg = 5
