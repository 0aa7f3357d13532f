-- Pass rate at or below the 0.33 and at or above the 0.67 quantile of each profile feature.
WITH ev AS (SELECT * FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL),
wk AS (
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
  FROM ev GROUP BY 1, 2),
ps AS (SELECT Student_ID, sum(act__Content_Study) AS act__Content_Study,
    sum(act__Video_Watch) AS act__Video_Watch,
    sum(act__Assessment_Start) AS act__Assessment_Start,
    sum(act__Assessment_Submit) AS act__Assessment_Submit,
    sum(act__Assignment_Start) AS act__Assignment_Start,
    sum(act__Assignment_Submit) AS act__Assignment_Submit,
    sum(act__Synchronous_Join) AS act__Synchronous_Join,
    sum(act__Synchronous_Leave) AS act__Synchronous_Leave,
    sum(act__Forum_View) AS act__Forum_View,
    sum(act__Forum_Post) AS act__Forum_Post,
    sum(act__Feedback_Review) AS act__Feedback_Review,
    sum(act__Dashboard_View) AS act__Dashboard_View,
    sum(act__Grade_Check) AS act__Grade_Check,
    sum(act__Resource_Download) AS act__Resource_Download,
    sum(act__Page_Navigation) AS act__Page_Navigation,
    sum(time__Morning) AS time__Morning,
    sum(time__Afternoon) AS time__Afternoon,
    sum(time__Evening) AS time__Evening,
    sum(time__Night) AS time__Night,
    sum(total_actions) AS total_actions, sum(n_sessions) AS n_sessions, sum(active_days) AS active_days, count(*) AS n_weeks
  FROM wk GROUP BY 1),
prof AS (SELECT Student_ID,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Content_Study / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Content_Study,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Video_Watch / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Video_Watch,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Assessment_Start / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Assessment_Start,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Assessment_Submit / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Assessment_Submit,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Assignment_Start / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Assignment_Start,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Assignment_Submit / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Assignment_Submit,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Synchronous_Join / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Synchronous_Join,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Synchronous_Leave / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Synchronous_Leave,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Forum_View / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Forum_View,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Forum_Post / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Forum_Post,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Feedback_Review / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Feedback_Review,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Dashboard_View / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Dashboard_View,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Grade_Check / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Grade_Check,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Resource_Download / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Resource_Download,
    CASE WHEN (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation) = 0 THEN 0.0 ELSE act__Page_Navigation / (act__Content_Study + act__Video_Watch + act__Assessment_Start + act__Assessment_Submit + act__Assignment_Start + act__Assignment_Submit + act__Synchronous_Join + act__Synchronous_Leave + act__Forum_View + act__Forum_Post + act__Feedback_Review + act__Dashboard_View + act__Grade_Check + act__Resource_Download + act__Page_Navigation)::DOUBLE END AS act__Page_Navigation,
    CASE WHEN (time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 0.0 ELSE time__Morning / (time__Morning + time__Afternoon + time__Evening + time__Night)::DOUBLE END AS time__Morning,
    CASE WHEN (time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 0.0 ELSE time__Afternoon / (time__Morning + time__Afternoon + time__Evening + time__Night)::DOUBLE END AS time__Afternoon,
    CASE WHEN (time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 0.0 ELSE time__Evening / (time__Morning + time__Afternoon + time__Evening + time__Night)::DOUBLE END AS time__Evening,
    CASE WHEN (time__Morning + time__Afternoon + time__Evening + time__Night) = 0 THEN 0.0 ELSE time__Night / (time__Morning + time__Afternoon + time__Evening + time__Night)::DOUBLE END AS time__Night,
    CAST(total_actions AS DOUBLE) AS total_actions, CAST(n_sessions AS DOUBLE) AS n_sessions, CAST(active_days AS DOUBLE) AS active_days, CAST(n_weeks AS DOUBLE) AS n_weeks
  FROM ps),
pl AS (SELECT Student_ID, CAST(avg(CASE WHEN lower(regexp_replace(Pass_Fail, '\s', '', 'g')) = 'pass' THEN 1.0 ELSE 0.0 END) >= 0.5 AS INTEGER) AS passed FROM academic_outcomes GROUP BY 1),
j AS (SELECT prof.*, CAST(pl.passed AS DOUBLE) AS passed FROM prof JOIN pl USING (Student_ID)),
lng AS (UNPIVOT (SELECT passed, act__Content_Study, act__Video_Watch, act__Assessment_Start, act__Assessment_Submit, act__Assignment_Start, act__Assignment_Submit, act__Synchronous_Join, act__Synchronous_Leave, act__Forum_View, act__Forum_Post, act__Feedback_Review, act__Dashboard_View, act__Grade_Check, act__Resource_Download, act__Page_Navigation, time__Morning, time__Afternoon, time__Evening, time__Night, total_actions, n_sessions, active_days, n_weeks FROM j) ON act__Content_Study, act__Video_Watch, act__Assessment_Start, act__Assessment_Submit, act__Assignment_Start, act__Assignment_Submit, act__Synchronous_Join, act__Synchronous_Leave, act__Forum_View, act__Forum_Post, act__Feedback_Review, act__Dashboard_View, act__Grade_Check, act__Resource_Download, act__Page_Navigation, time__Morning, time__Afternoon, time__Evening, time__Night, total_actions, n_sessions, active_days, n_weeks INTO NAME feature VALUE value),
q AS (SELECT feature, quantile_cont(value, 0.33) AS lo, quantile_cont(value, 0.67) AS hi FROM lng GROUP BY 1),
per AS (
  SELECT lng.feature,
    100.0 * avg(CASE WHEN value <= lo THEN passed END) AS low_pct,
    100.0 * avg(CASE WHEN value >= hi THEN passed END) AS high_pct
  FROM lng JOIN q USING (feature) GROUP BY 1)
SELECT feature, round_even((low_pct) * 1e4, 0) / 1e4 AS low_pct, round_even((high_pct) * 1e4, 0) / 1e4 AS high_pct,
  CASE WHEN high_pct > low_pct THEN 'UP' ELSE 'DOWN' END AS direction
FROM per
