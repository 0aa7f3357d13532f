-- Mean course outcomes per student.
SELECT Student_ID, count(*) AS n_courses, avg(Final_Grade) AS avg_final_grade, avg(Quiz_Average) AS avg_quiz,
  avg(Course_Completion_Percentage) AS avg_completion, avg(CASE WHEN lower(regexp_replace(Pass_Fail, '\s', '', 'g')) = 'pass' THEN 1.0 ELSE 0.0 END) AS pass_share
FROM academic_outcomes GROUP BY 1
