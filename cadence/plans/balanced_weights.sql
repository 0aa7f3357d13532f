-- Class-balancing weights of the training students.
WITH ev AS (SELECT * FROM activity_logs WHERE Student_ID IS NOT NULL AND "Timestamp" IS NOT NULL),
ew AS (SELECT *, CAST(date_trunc('week', "Timestamp") AS DATE) AS wk FROM ev),
ef AS (SELECT Student_ID, min(wk) AS w0 FROM ew GROUP BY 1),
ek AS (SELECT ew.* FROM ew JOIN ef USING (Student_ID) WHERE date_diff('day', ef.w0, ew.wk) < 28),
vol AS (
  SELECT Student_ID,
    count(*) FILTER (WHERE Action_Type = 'Login') AS n_logins,
    count(*) AS total_actions,
    count(DISTINCT Session_ID) AS n_sessions,
    count(DISTINCT CAST("Timestamp" AS DATE)) AS active_days,
    CAST(coalesce(sum(Duration_Seconds), 0) AS BIGINT) AS total_seconds,
    coalesce(sum(Duration_Seconds), 0) / (CASE WHEN count(DISTINCT Session_ID) = 0 THEN 1 ELSE count(DISTINCT Session_ID) END)::DOUBLE AS avg_session_len
  FROM ek GROUP BY 1),
pl AS (SELECT Student_ID, CAST(avg(CASE WHEN lower(regexp_replace(Pass_Fail, '\s', '', 'g')) = 'pass' THEN 1.0 ELSE 0.0 END) >= 0.5 AS INTEGER) AS passed FROM academic_outcomes GROUP BY 1),
t AS (SELECT vol.*, pl.passed FROM vol JOIN pl USING (Student_ID)),
c AS (SELECT passed, count(*) AS nc FROM t GROUP BY 1),
tot AS (SELECT sum(nc) AS n, CAST(ceil(0.25 * sum(nc)) AS BIGINT) AS test_n FROM c),
q AS (SELECT c.passed, c.nc * tot.test_n / tot.n AS ex, floor(c.nc * tot.test_n / tot.n) AS fl, tot.test_n FROM c, tot),
r AS (SELECT *, row_number() OVER (ORDER BY ex - fl DESC, passed) AS rr, test_n - sum(fl) OVER () AS left_over FROM q),
quota AS (SELECT passed, fl + CASE WHEN rr <= left_over THEN 1 ELSE 0 END AS quota FROM r),
ranked AS (SELECT Student_ID, passed, row_number() OVER (PARTITION BY passed ORDER BY md5('42:' || Student_ID), Student_ID) AS rk FROM t),
split AS (SELECT ranked.Student_ID, ranked.passed, ranked.rk <= quota.quota AS is_test FROM ranked JOIN quota USING (passed)),
tr AS (SELECT * FROM split WHERE NOT is_test),
cc AS (SELECT passed, count(*) AS nc FROM tr GROUP BY 1)
SELECT tr.Student_ID, tr.passed, (SELECT count(*) FROM tr) / ((SELECT count(*) FROM cc) * cc.nc)::DOUBLE AS weight
FROM tr JOIN cc USING (passed)
