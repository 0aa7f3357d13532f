-- Share of all events in each time-of-day bin.
WITH e AS (SELECT hour("Timestamp") AS h FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL),
b AS (
  SELECT 'Morning' AS bin, count(*) FILTER (WHERE h BETWEEN 6 AND 11) AS n FROM e
  UNION ALL SELECT 'Afternoon', count(*) FILTER (WHERE h BETWEEN 12 AND 17) FROM e
  UNION ALL SELECT 'Evening', count(*) FILTER (WHERE h BETWEEN 18 AND 21) FROM e
  UNION ALL SELECT 'Night', count(*) FILTER (WHERE h < 6 OR h > 21) FROM e
)
SELECT bin, n, round_even(100.0 * n / (SELECT count(*) FROM e) * 10000, 0) / 10000 AS pct FROM b
