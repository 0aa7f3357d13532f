-- The 19 action and time counts of each student-week over their joint total.
WITH wk AS (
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
  count(*) FILTER (WHERE hour("Timestamp") < 6 OR hour("Timestamp") > 21) AS time__Night
FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
GROUP BY 1, 2)
SELECT Student_ID, week_start,
  act__Content_Study / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Content_Study,
  act__Video_Watch / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Video_Watch,
  act__Assessment_Start / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Assessment_Start,
  act__Assessment_Submit / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Assessment_Submit,
  act__Assignment_Start / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Assignment_Start,
  act__Assignment_Submit / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Assignment_Submit,
  act__Synchronous_Join / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Synchronous_Join,
  act__Synchronous_Leave / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Synchronous_Leave,
  act__Forum_View / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Forum_View,
  act__Forum_Post / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Forum_Post,
  act__Feedback_Review / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Feedback_Review,
  act__Dashboard_View / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Dashboard_View,
  act__Grade_Check / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Grade_Check,
  act__Resource_Download / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Resource_Download,
  act__Page_Navigation / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS act__Page_Navigation,
  time__Morning / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS time__Morning,
  time__Afternoon / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS time__Afternoon,
  time__Evening / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS time__Evening,
  time__Night / (CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 1 ELSE (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation + time__Morning + time__Afternoon + time__Evening + time__Night) END)::DOUBLE AS time__Night
FROM wk
