-- Pass label per student and the overall base rate.
WITH pl AS (SELECT Student_ID, CAST(avg(CASE WHEN lower(regexp_replace(Pass_Fail, '\s', '', 'g')) = 'pass' THEN 1.0 ELSE 0.0 END) >= 0.5 AS INTEGER) AS passed FROM academic_outcomes GROUP BY 1)
SELECT Student_ID, passed, avg(passed) OVER () AS base_rate FROM pl
