-- Each active week with the next active week of the whole log.
WITH ev AS (SELECT * FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL),
weeks AS (SELECT DISTINCT CAST(date_trunc('week', "Timestamp") AS DATE) AS week_start FROM ev),
n AS (SELECT week_start, lead(week_start) OVER (ORDER BY week_start) AS next_week FROM weeks)
SELECT week_start, next_week, CAST(date_diff('day', week_start, next_week) AS INTEGER) AS gap_days
FROM n WHERE next_week IS NOT NULL
