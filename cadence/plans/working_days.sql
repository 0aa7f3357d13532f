-- Weekdays of the school year minus holidays.
WITH cal AS (
  SELECT CAST(d AS DATE) AS day, CAST(isodow(d) AS INTEGER) AS day_of_week
  FROM range(TIMESTAMP '2025-08-15', TIMESTAMP '2026-06-11', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT Holiday_Date FROM holidays))
SELECT day, day_of_week FROM cal
