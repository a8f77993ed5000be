-- Segments whose hourly truncated mean speed fell by at least 20 mph from the previous hour.
WITH stats AS (
  SELECT xway, dir, seg, CAST(floor("time" / 3600) * 3600 AS INTEGER) AS window_start,
         CAST(sum(spd) // count(*) AS INTEGER) AS avg_spd, count(*) AS report_count
  FROM position_reports
  GROUP BY xway, dir, seg, floor("time" / 3600))
SELECT cur.xway, cur.dir, cur.seg, cur.window_start, prev.avg_spd AS prev_avg_spd, cur.avg_spd,
       cur.report_count
FROM stats cur
JOIN stats prev ON prev.xway = cur.xway AND prev.dir = cur.dir AND prev.seg = cur.seg
                AND prev.window_start = cur.window_start - 3600
WHERE prev.avg_spd - cur.avg_spd >= 20
