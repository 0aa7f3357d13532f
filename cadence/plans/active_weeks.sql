-- Student-weeks with at least three events.
SELECT Student_ID, CAST(date_trunc('week', "Timestamp") AS DATE) AS week_start, count(*) AS total_actions
FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 3
