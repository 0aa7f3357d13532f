-- Sessions from Login markers: running count of logins per student.
WITH e AS (SELECT DISTINCT * FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL),
o AS (
  SELECT *, sum(CASE WHEN Action_Type = 'Login' THEN 1 ELSE 0 END) OVER (
    PARTITION BY Student_ID ORDER BY "Timestamp", CASE WHEN Action_Type = 'Login' THEN 0 ELSE 1 END, Action_Type
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM e)
SELECT Student_ID, CAST(session_no AS BIGINT) AS session_no, min("Timestamp") AS start_ts, max("Timestamp") AS end_ts,
  count(*) AS n_events, bool_or(Action_Type = 'Logout') AS closed
FROM o GROUP BY 1, 2
