-- Scores clamped to 0-100 and pass/fail from the thresholds.
WITH d AS (SELECT DISTINCT * FROM academic_outcomes)
SELECT Student_ID, Subject, CAST(CASE WHEN Final_Grade IS NULL THEN NULL WHEN Final_Grade < 0 THEN 0 WHEN Final_Grade > 100 THEN 100 ELSE Final_Grade END AS BIGINT) AS final_grade, CAST(CASE WHEN Assignment_Average IS NULL THEN NULL WHEN Assignment_Average < 0 THEN 0 WHEN Assignment_Average > 100 THEN 100 ELSE Assignment_Average END AS BIGINT) AS assignment_avg,
  CAST(CASE WHEN Quiz_Average IS NULL THEN NULL WHEN Quiz_Average < 0 THEN 0 WHEN Quiz_Average > 100 THEN 100 ELSE Quiz_Average END AS BIGINT) AS quiz_avg, CAST(CASE WHEN Standardized_Test_Score IS NULL THEN NULL WHEN Standardized_Test_Score < 0 THEN 0 WHEN Standardized_Test_Score > 100 THEN 100 ELSE Standardized_Test_Score END AS BIGINT) AS test_score,
  Course_Completion_Percentage AS completion, CASE WHEN CAST(CASE WHEN Final_Grade IS NULL THEN NULL WHEN Final_Grade < 0 THEN 0 WHEN Final_Grade > 100 THEN 100 ELSE Final_Grade END AS BIGINT) >= 60 AND Course_Completion_Percentage >= 70 THEN 'Pass' ELSE 'Fail' END AS pass_fail,
  coalesce(lower(regexp_replace(Pass_Fail, '\s', '', 'g')) = lower(CASE WHEN CAST(CASE WHEN Final_Grade IS NULL THEN NULL WHEN Final_Grade < 0 THEN 0 WHEN Final_Grade > 100 THEN 100 ELSE Final_Grade END AS BIGINT) >= 60 AND Course_Completion_Percentage >= 70 THEN 'Pass' ELSE 'Fail' END), false) AS stored_agrees
FROM d
