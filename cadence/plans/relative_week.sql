-- Calendar weeks since each student's first active week.
WITH ev AS (SELECT * FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL),
k AS (SELECT DISTINCT Student_ID, CAST(date_trunc('week', "Timestamp") AS DATE) AS week_start FROM ev)
SELECT Student_ID, week_start,
  CAST(date_diff('day', min(week_start) OVER (PARTITION BY Student_ID), week_start) // 7 AS INTEGER) AS week_idx
FROM k
