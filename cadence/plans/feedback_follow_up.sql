-- Staff contacts that students act on before the next one.
WITH pl AS (
  SELECT Student_ID, CAST(avg(CASE WHEN lower(regexp_replace(Pass_Fail, '\s', '', 'g')) = 'pass' THEN 1.0 ELSE 0.0 END) >= 0.5 AS INTEGER) AS passed
  FROM academic_outcomes GROUP BY 1),
staff AS (
  SELECT Interaction_ID, Student_ID, Interaction_Type, passed, "Timestamp" AS t0,
    min("Timestamp") OVER (PARTITION BY Student_ID ORDER BY epoch_us("Timestamp") RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS t1
  FROM interaction_metadata JOIN pl USING (Student_ID)
  WHERE "Timestamp" IS NOT NULL AND Interaction_Type IN ('Teacher_Feedback', 'Progress_Alert', 'Office_Hours_Invite')),
seen AS (
  SELECT Interaction_ID, min(a."Timestamp") AS seen
  FROM staff JOIN activity_logs a ON a.Student_ID = staff.Student_ID AND a."Timestamp" > t0 AND (t1 IS NULL OR a."Timestamp" < t1)
  WHERE Action_Type = 'Feedback_Review' GROUP BY 1),
done AS (
  SELECT Interaction_ID, min(a."Timestamp") AS done
  FROM staff JOIN seen USING (Interaction_ID)
  JOIN activity_logs a ON a.Student_ID = staff.Student_ID AND a."Timestamp" > seen AND (t1 IS NULL OR a."Timestamp" < t1)
  WHERE Action_Type IN ('Assignment_Submit', 'Assessment_Submit') GROUP BY 1)
SELECT Interaction_Type, passed, count(*) AS n_contacts,
  round_even(100.0 * count(done) / count(*), 4) AS acted_pct,
  round_even(median((epoch_us(done) - epoch_us(t0)) / 3.6e9), 4) AS median_hours
FROM staff LEFT JOIN done USING (Interaction_ID) GROUP BY ALL
