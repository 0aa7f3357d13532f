-- The 10,000 student-weeks first by md5 of '42:<student>:<week>'.
WITH ev AS (SELECT * FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL),
k AS (SELECT DISTINCT Student_ID, CAST(date_trunc('week', "Timestamp") AS DATE) AS week_start FROM ev)
SELECT Student_ID, week_start FROM k
ORDER BY md5('42:' || Student_ID || ':' || strftime(week_start, '%Y-%m-%d')), Student_ID, week_start
LIMIT 10000
