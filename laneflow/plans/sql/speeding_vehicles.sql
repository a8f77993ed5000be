-- Vehicle windows of the speeder report whose truncated mean exceeds 60.
SELECT first_time, vid, avg_spd, xway
FROM (SELECT CAST(min("time") AS INTEGER) AS first_time, vid,
             CAST(sum(spd) // count(*) AS INTEGER) AS avg_spd, xway
      FROM position_reports
      WHERE dir = 0 AND seg BETWEEN 2 AND 7
      GROUP BY floor("time" / 1800), vid, xway)
WHERE avg_spd > 60
