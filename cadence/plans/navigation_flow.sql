-- Moves between behavioural actions within a student's day.
WITH kept AS (
  SELECT DISTINCT Student_ID, "Timestamp", Session_ID, Action_Type FROM activity_logs
  WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL AND Action_Type IN (
    'Content_Study', 'Video_Watch', 'Assessment_Start', 'Assessment_Submit', 'Assignment_Start', 'Assignment_Submit',
    'Synchronous_Join', 'Synchronous_Leave', 'Forum_View', 'Forum_Post', 'Feedback_Review', 'Dashboard_View',
    'Grade_Check', 'Resource_Download', 'Page_Navigation')),
moves AS (
  SELECT Action_Type AS from_action, lead(Action_Type) OVER (
    PARTITION BY Student_ID, CAST("Timestamp" AS DATE) ORDER BY "Timestamp", Action_Type) AS to_action
  FROM kept)
SELECT from_action, to_action, count(*) AS n,
  round_even(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY from_action), 4) AS pct
FROM moves WHERE to_action IS NOT NULL GROUP BY from_action, to_action
