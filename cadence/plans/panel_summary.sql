-- Size, students, span and weeks per student of the weekly panel.
WITH panel AS (SELECT DISTINCT Student_ID, CAST(date_trunc('week', "Timestamp") AS DATE) AS week_start FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL),
per AS (SELECT Student_ID, count(*) AS w FROM panel GROUP BY 1)
SELECT (SELECT count(*) FROM panel) AS n_rows,
  count(*) AS n_students,
  CAST(22 AS INTEGER) AS n_feature_cols,
  (SELECT min(week_start) FROM panel) AS first_week,
  (SELECT max(week_start) FROM panel) AS last_week,
  min(w) AS min_weeks,
  CAST(floor(median(w)) AS BIGINT) AS median_weeks,
  max(w) AS max_weeks,
  round_even(avg(w) * 10000, 0) / 10000 AS mean_weeks
FROM per
