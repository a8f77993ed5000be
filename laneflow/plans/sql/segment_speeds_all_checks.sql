-- Per-vehicle hourly averages for every watched segment, tagged with check_id.
SELECT c.check_id, r.vid, first(r.xway ORDER BY r."time", r.xway) AS xway,
       CAST(sum(r.spd) // count(*) AS INTEGER) AS avg_spd
FROM position_reports r JOIN segment_checks c ON r.seg = c.segment
GROUP BY c.check_id, floor(r."time" / 3600), r.vid
