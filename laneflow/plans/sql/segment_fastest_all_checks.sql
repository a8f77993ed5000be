-- Fastest vehicle per (hour, xway) for every watched segment, tagged with check_id.
SELECT check_id, first(vid ORDER BY avg_spd DESC, vid) AS vid, xway,
       CAST(max(avg_spd) AS INTEGER) AS avg_spd
FROM (SELECT c.check_id, floor(r."time" / 3600) AS w, r.vid,
             first(r.xway ORDER BY r."time", r.xway) AS xway, sum(r.spd) // count(*) AS avg_spd
      FROM position_reports r JOIN segment_checks c ON r.seg = c.segment
      GROUP BY c.check_id, w, r.vid)
GROUP BY check_id, w, xway
