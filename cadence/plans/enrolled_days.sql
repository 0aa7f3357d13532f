-- School days inside each enrolment.
WITH cal AS (
  SELECT CAST(d AS DATE) AS day, CAST(isodow(d) AS INTEGER) AS day_of_week
  FROM range(TIMESTAMP '2025-08-15', TIMESTAMP '2026-06-11', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT Holiday_Date FROM holidays)),
d AS (SELECT DISTINCT Student_ID, Enrollment_Start, Enrollment_End FROM demographics)
SELECT d.Student_ID, cal.day, CAST(greatest(1, date_diff('day', Enrollment_Start, Enrollment_End) + 1) AS INTEGER) AS span_days
FROM d JOIN cal ON cal.day BETWEEN d.Enrollment_Start AND d.Enrollment_End
