-- Hour, date, Monday week start and four-bin time of day of every timed event.
SELECT Student_ID, "Timestamp", Action_Type,
  CAST(hour("Timestamp") AS INTEGER) AS hour,
  CAST("Timestamp" AS DATE) AS event_date,
  CAST(date_trunc('week', "Timestamp") AS DATE) AS week_start,
  CASE WHEN hour("Timestamp") BETWEEN 6 AND 11 THEN 'Morning'
       WHEN hour("Timestamp") BETWEEN 12 AND 17 THEN 'Afternoon'
       WHEN hour("Timestamp") BETWEEN 18 AND 21 THEN 'Evening'
       ELSE 'Night' END AS time_bin
FROM activity_logs WHERE "Timestamp" IS NOT NULL
