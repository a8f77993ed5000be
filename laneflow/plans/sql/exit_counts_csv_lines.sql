-- Lines of the hourly exit counts written as headerless CSV.
SELECT min("time") || ',' || xway || ',4,' || count(*) AS line
FROM position_reports
WHERE lane = 4
GROUP BY floor("time" / 3600), xway
