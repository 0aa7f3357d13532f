-- Volume over each student's first four calendar weeks of activity.
WITH ev AS (SELECT * FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL),
ew AS (SELECT *, CAST(date_trunc('week', "Timestamp") AS DATE) AS wk FROM ev),
ef AS (SELECT Student_ID, min(wk) AS w0 FROM ew GROUP BY 1),
ek AS (SELECT ew.* FROM ew JOIN ef USING (Student_ID) WHERE date_diff('day', ef.w0, ew.wk) < 28),
vol AS (
  SELECT Student_ID,
    count(*) FILTER (WHERE Action_Type = 'Login') AS n_logins,
    count(*) AS total_actions,
    count(DISTINCT Session_ID) AS n_sessions,
    count(DISTINCT CAST("Timestamp" AS DATE)) AS active_days,
    CAST(coalesce(sum(Duration_Seconds), 0) AS BIGINT) AS total_seconds,
    coalesce(sum(Duration_Seconds), 0) / (CASE WHEN count(DISTINCT Session_ID) = 0 THEN 1 ELSE count(DISTINCT Session_ID) END)::DOUBLE AS avg_session_len
  FROM ek GROUP BY 1)
SELECT * FROM vol
