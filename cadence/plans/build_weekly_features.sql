-- One behaviour vector per student and week.
SELECT Student_ID, CAST(date_trunc('week', "Timestamp") AS DATE) AS week_start,
  count(*) FILTER (WHERE Action_Type = 'Content_Study') AS act__Content_Study,
  count(*) FILTER (WHERE Action_Type = 'Video_Watch') AS act__Video_Watch,
  count(*) FILTER (WHERE Action_Type = 'Assessment_Start') AS act__Assessment_Start,
  count(*) FILTER (WHERE Action_Type = 'Assessment_Submit') AS act__Assessment_Submit,
  count(*) FILTER (WHERE Action_Type = 'Assignment_Start') AS act__Assignment_Start,
  count(*) FILTER (WHERE Action_Type = 'Assignment_Submit') AS act__Assignment_Submit,
  count(*) FILTER (WHERE Action_Type = 'Synchronous_Join') AS act__Synchronous_Join,
  count(*) FILTER (WHERE Action_Type = 'Synchronous_Leave') AS act__Synchronous_Leave,
  count(*) FILTER (WHERE Action_Type = 'Forum_View') AS act__Forum_View,
  count(*) FILTER (WHERE Action_Type = 'Forum_Post') AS act__Forum_Post,
  count(*) FILTER (WHERE Action_Type = 'Feedback_Review') AS act__Feedback_Review,
  count(*) FILTER (WHERE Action_Type = 'Dashboard_View') AS act__Dashboard_View,
  count(*) FILTER (WHERE Action_Type = 'Grade_Check') AS act__Grade_Check,
  count(*) FILTER (WHERE Action_Type = 'Resource_Download') AS act__Resource_Download,
  count(*) FILTER (WHERE Action_Type = 'Page_Navigation') AS act__Page_Navigation,
  count(*) FILTER (WHERE hour("Timestamp") BETWEEN 6 AND 11) AS time__Morning,
  count(*) FILTER (WHERE hour("Timestamp") BETWEEN 12 AND 17) AS time__Afternoon,
  count(*) FILTER (WHERE hour("Timestamp") BETWEEN 18 AND 21) AS time__Evening,
  count(*) FILTER (WHERE hour("Timestamp") < 6 OR hour("Timestamp") > 21) AS time__Night,
  count(DISTINCT Session_ID) AS n_sessions,
  count(DISTINCT CAST("Timestamp" AS DATE)) AS active_days,
  count(*) AS total_actions
FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
GROUP BY 1, 2
