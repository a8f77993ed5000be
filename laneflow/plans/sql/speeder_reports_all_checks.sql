-- The speeder report for every speed_checks row, tagged with its check_id.
SELECT check_id, CAST(min(first_time) AS INTEGER) AS first_time, xway,
       count(*) AS vehicle_count,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY vid) || ' ]' AS vids
FROM (SELECT c.check_id, c.speed, floor(r."time" / c.window_seconds) AS w, r.vid, r.xway,
             min(r."time") AS first_time, sum(r.spd) // count(*) AS avg_spd
      FROM position_reports r
      JOIN speed_checks c ON r.dir = 0 AND r.seg BETWEEN c.start_segment AND c.end_segment
      GROUP BY c.check_id, c.speed, w, r.vid, r.xway)
WHERE avg_spd > speed
GROUP BY check_id, w, xway
