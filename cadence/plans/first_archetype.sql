-- Archetype of each student's earliest event (ties: smallest value).
WITH ev AS (SELECT * FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL),
first_ts AS (SELECT Student_ID, min("Timestamp") AS t FROM ev GROUP BY 1),
truth AS (
  SELECT e.Student_ID, min(e.Archetype) AS archetype
  FROM ev e JOIN first_ts f ON e.Student_ID = f.Student_ID AND e."Timestamp" = f.t GROUP BY 1)
SELECT Student_ID, archetype FROM truth
