-- Exit-lane reports projected to time, expressway and lane.
SELECT "time", xway, lane FROM position_reports WHERE lane = 4
