-- Students with events in both 2025-10-06 and 2025-10-13 weeks.
WITH ev AS (SELECT * FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL),
k AS (SELECT DISTINCT Student_ID, CAST(date_trunc('week', "Timestamp") AS DATE) AS week_start FROM ev)
SELECT Student_ID FROM k WHERE week_start IN (DATE '2025-10-06', DATE '2025-10-13')
GROUP BY 1 HAVING count(DISTINCT week_start) = 2
