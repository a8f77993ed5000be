-- Hour-over-hour change of each vehicle's truncated mean speed on a segment.
WITH means AS (
  SELECT seg, vid, CAST(floor("time" / 3600) * 3600 AS INTEGER) AS window_start,
         CAST(sum(spd) // count(*) AS INTEGER) AS avg_spd
  FROM position_reports
  GROUP BY seg, vid, floor("time" / 3600))
SELECT cur.seg, cur.vid, cur.window_start, prev.avg_spd AS previous_avg_spd, cur.avg_spd,
       cur.avg_spd - prev.avg_spd AS change
FROM means cur
JOIN means prev ON prev.seg = cur.seg AND prev.vid = cur.vid
                AND prev.window_start = cur.window_start - 3600
