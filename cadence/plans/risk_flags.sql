-- Clean risk, IEP and withdrawal flags plus the grade band per student.
WITH d AS (SELECT DISTINCT * FROM demographics),
g AS (SELECT *, CASE WHEN upper(regexp_replace(Grade_Level, '^\s+|\s+$', '', 'g')) IN ('K', 'KINDERGARTEN') THEN 0 ELSE TRY_CAST(NULLIF(regexp_replace(Grade_Level, '[^0-9]', '', 'g'), '') AS INTEGER) END AS gn FROM d)
SELECT Student_ID, coalesce(lower(regexp_replace(At_Risk_Status, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes', 'at-risk', 'at_risk'), false) AS at_risk, coalesce(IEP_Status, false) AS iep, Withdrawn AS withdrawn,
  gn AS grade_number, CASE WHEN gn BETWEEN 0 AND 5 THEN 'K-5' ELSE '6-12' END AS grade_band
FROM g
