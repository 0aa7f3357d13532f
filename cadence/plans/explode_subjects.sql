-- One row per student and distinct listed subject, with the school stage.
WITH d AS (SELECT DISTINCT Student_ID, Grade_Level, Subjects FROM demographics),
g AS (SELECT *, CASE WHEN upper(regexp_replace(Grade_Level, '^\s+|\s+$', '', 'g')) IN ('K', 'KINDERGARTEN') THEN 0 ELSE TRY_CAST(NULLIF(regexp_replace(Grade_Level, '[^0-9]', '', 'g'), '') AS INTEGER) END AS gn FROM d),
s AS (SELECT Student_ID, gn, regexp_replace(unnest(string_split(Subjects, ';')), '^\s+|\s+$', '', 'g') AS subject FROM g)
SELECT DISTINCT Student_ID,
  CASE WHEN gn BETWEEN 0 AND 5 THEN 'K-5' WHEN gn BETWEEN 6 AND 8 THEN '6-8' ELSE 'High' END AS stage,
  subject
FROM s WHERE subject <> ''
