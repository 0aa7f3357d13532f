-- Panel rows and distinct students, grades, schools and states.
WITH panel AS (SELECT DISTINCT Student_ID, CAST(date_trunc('week', "Timestamp") AS DATE) AS week_start FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL),
dem AS (SELECT DISTINCT Student_ID, Grade_Level, School_ID, State FROM demographics)
SELECT count(*) AS n_rows, count(DISTINCT p.Student_ID) AS n_students,
  count(DISTINCT d.Grade_Level) AS n_grades, count(DISTINCT d.School_ID) AS n_schools,
  count(DISTINCT d.State) AS n_states
FROM panel p LEFT JOIN dem d USING (Student_ID)
