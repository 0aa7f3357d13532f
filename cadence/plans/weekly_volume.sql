-- Distinct sessions, distinct days and events per student-week.
SELECT Student_ID, CAST(date_trunc('week', "Timestamp") AS DATE) AS week_start,
  count(DISTINCT Session_ID) AS n_sessions,
  count(DISTINCT CAST("Timestamp" AS DATE)) AS active_days,
  count(*) AS total_actions
FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
GROUP BY 1, 2
