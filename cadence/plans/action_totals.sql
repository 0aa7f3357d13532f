-- Total of each behavioural action, ranked by total then name.
WITH t AS (
  SELECT 'act__Content_Study' AS feature, count(*) FILTER (WHERE Action_Type = 'Content_Study') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Video_Watch' AS feature, count(*) FILTER (WHERE Action_Type = 'Video_Watch') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Assessment_Start' AS feature, count(*) FILTER (WHERE Action_Type = 'Assessment_Start') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Assessment_Submit' AS feature, count(*) FILTER (WHERE Action_Type = 'Assessment_Submit') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Assignment_Start' AS feature, count(*) FILTER (WHERE Action_Type = 'Assignment_Start') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Assignment_Submit' AS feature, count(*) FILTER (WHERE Action_Type = 'Assignment_Submit') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Synchronous_Join' AS feature, count(*) FILTER (WHERE Action_Type = 'Synchronous_Join') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Synchronous_Leave' AS feature, count(*) FILTER (WHERE Action_Type = 'Synchronous_Leave') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Forum_View' AS feature, count(*) FILTER (WHERE Action_Type = 'Forum_View') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Forum_Post' AS feature, count(*) FILTER (WHERE Action_Type = 'Forum_Post') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Feedback_Review' AS feature, count(*) FILTER (WHERE Action_Type = 'Feedback_Review') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Dashboard_View' AS feature, count(*) FILTER (WHERE Action_Type = 'Dashboard_View') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Grade_Check' AS feature, count(*) FILTER (WHERE Action_Type = 'Grade_Check') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Resource_Download' AS feature, count(*) FILTER (WHERE Action_Type = 'Resource_Download') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  UNION ALL SELECT 'act__Page_Navigation' AS feature, count(*) FILTER (WHERE Action_Type = 'Page_Navigation') AS total FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
)
SELECT feature, total, CAST(row_number() OVER (ORDER BY total DESC, feature) AS INTEGER) AS rank FROM t
