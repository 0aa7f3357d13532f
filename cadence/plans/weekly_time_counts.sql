-- Count of all events per student-week in four time-of-day bins.
SELECT Student_ID, CAST(date_trunc('week', "Timestamp") AS DATE) AS week_start,
  count(*) FILTER (WHERE hour("Timestamp") BETWEEN 6 AND 11) AS time__Morning,
  count(*) FILTER (WHERE hour("Timestamp") BETWEEN 12 AND 17) AS time__Afternoon,
  count(*) FILTER (WHERE hour("Timestamp") BETWEEN 18 AND 21) AS time__Evening,
  count(*) FILTER (WHERE hour("Timestamp") < 6 OR hour("Timestamp") > 21) AS time__Night
FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL
GROUP BY 1, 2
