-- Share of each move among a student's moves, compared with passing.
WITH kept AS (
  SELECT DISTINCT Student_ID, "Timestamp", Session_ID, Action_Type FROM activity_logs
  WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL AND Action_Type IN (
    'Content_Study', 'Video_Watch', 'Assessment_Start', 'Assessment_Submit', 'Assignment_Start', 'Assignment_Submit',
    'Synchronous_Join', 'Synchronous_Leave', 'Forum_View', 'Forum_Post', 'Feedback_Review', 'Dashboard_View',
    'Grade_Check', 'Resource_Download', 'Page_Navigation')),
pairs AS (
  SELECT Student_ID, Action_Type AS from_action, lead(Action_Type) OVER (
    PARTITION BY Student_ID, CAST("Timestamp" AS DATE) ORDER BY "Timestamp", Action_Type) AS to_action
  FROM kept),
pl AS (
  SELECT Student_ID, CAST(avg(CASE WHEN lower(regexp_replace(Pass_Fail, '\s', '', 'g')) = 'pass' THEN 1.0 ELSE 0.0 END) >= 0.5 AS INTEGER) AS passed
  FROM academic_outcomes GROUP BY 1),
moves AS (SELECT * FROM pairs JOIN pl USING (Student_ID) WHERE to_action IS NOT NULL),
grid AS (
  SELECT * FROM (SELECT Student_ID, passed, count(*) AS total FROM moves GROUP BY ALL)
  CROSS JOIN (SELECT DISTINCT from_action, to_action FROM moves)),
shares AS (
  SELECT from_action, to_action, passed, 100.0 * coalesce(n, 0) / total AS share
  FROM grid LEFT JOIN (SELECT Student_ID, from_action, to_action, count(*) AS n FROM moves GROUP BY ALL)
  USING (Student_ID, from_action, to_action)),
per AS (
  SELECT from_action, to_action,
    round_even(avg(share) FILTER (passed = 1), 6) AS pass_share,
    round_even(avg(share) FILTER (passed = 0), 6) AS fail_share,
    CASE WHEN min(share) < max(share) AND min(passed) < max(passed) THEN round_even(corr(share, passed), 6) END AS correlation
  FROM shares GROUP BY ALL)
SELECT *, CASE WHEN correlation IS NOT NULL THEN CAST(
  row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, from_action, to_action) AS INTEGER) END AS rank
FROM per
