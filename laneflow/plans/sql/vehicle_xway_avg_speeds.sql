-- Truncated mean speed per (30-minute window, vid, xway), eastbound on segments 2 to 7.
SELECT CAST(min("time") AS INTEGER) AS first_time, vid,
       CAST(sum(spd) // count(*) AS INTEGER) AS avg_spd, xway
FROM position_reports
WHERE dir = 0 AND seg BETWEEN 2 AND 7
GROUP BY floor("time" / 1800), vid, xway
