-- Resource category and three-bin day part of every event.
SELECT Student_ID, "Timestamp", Action_Type,
  CASE WHEN Action_Type IN ('Login', 'Logout') THEN 'System'
       WHEN Action_Type IN ('Content_Study', 'Video_Watch', 'Resource_Download') THEN 'Asynchronous Content'
       WHEN Action_Type IN ('Assessment_Start', 'Assessment_Submit', 'Assignment_Start', 'Assignment_Submit') THEN 'Assessment Platform'
       WHEN Action_Type IN ('Synchronous_Join', 'Synchronous_Leave') THEN 'Live Classroom'
       WHEN Action_Type IN ('Forum_View', 'Forum_Post') THEN 'Discussion Board'
       WHEN Action_Type IN ('Feedback_Review', 'Dashboard_View', 'Grade_Check', 'Page_Navigation') THEN 'Navigation'
  END AS category,
  CASE WHEN "Timestamp" IS NULL THEN NULL
       WHEN hour("Timestamp") BETWEEN 5 AND 11 THEN 'Morning'
       WHEN hour("Timestamp") BETWEEN 12 AND 16 THEN 'Afternoon'
       ELSE 'Evening' END AS day_part
FROM activity_logs
