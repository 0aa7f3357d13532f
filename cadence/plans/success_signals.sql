-- Correlation of four study signals with the mean final grade.
WITH days AS (
  SELECT Student_ID, CAST("Timestamp" AS DATE) AS day,
    min(hour("Timestamp") * 60 + minute("Timestamp")) AS start,
    count(*) FILTER (Action_Type = 'Synchronous_Join') AS live,
    count(*) FILTER (Action_Type IN ('Content_Study', 'Assignment_Submit')) AS own
  FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL GROUP BY ALL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY Student_ID ORDER BY day) AS gap FROM days),
per AS (
  SELECT Student_ID, stddev_pop(start) AS start_spread, max(gap)::DOUBLE AS longest_gap,
    least(sum(live), sum(own))::DOUBLE / nullif(greatest(sum(live), sum(own)), 0) AS live_balance
  FROM gaps GROUP BY Student_ID),
grades AS (SELECT Student_ID, avg(Final_Grade) AS grade FROM academic_outcomes GROUP BY Student_ID),
met AS (SELECT Student_ID, count(*) AS n FROM interaction_metadata GROUP BY Student_ID),
j AS (SELECT per.*, grade, coalesce(n, 0)::DOUBLE AS contacts
  FROM per JOIN grades USING (Student_ID) LEFT JOIN met USING (Student_ID)),
long AS (
  SELECT 'start_spread' AS signal, start_spread AS x, grade FROM j UNION ALL
  SELECT 'live_balance', live_balance, grade FROM j UNION ALL
  SELECT 'contacts', contacts, grade FROM j UNION ALL
  SELECT 'longest_gap', longest_gap, grade FROM j)
SELECT signal, count(x) AS n_students, round_even(corr(x, grade), 6) AS correlation FROM long GROUP BY signal
