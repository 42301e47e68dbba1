-- Expected result of call_source_reconciliation, in DuckDB SQL over the raw tables.
WITH a AS (SELECT DISTINCT call_id, CAST(call_ts AS DATE) AS day, phone FROM dial_attempts WHERE campaign = 'HOME' AND phone IS NOT NULL),
l AS (SELECT DISTINCT log_id, CAST(call_ts AS DATE) AS day, phone FROM dialer_log WHERE campaign_id = 'OBHOME01' AND phone IS NOT NULL),
ap AS (SELECT DISTINCT day, phone FROM a), lp AS (SELECT DISTINCT day, phone FROM l),
pj AS (SELECT coalesce(ap.day, lp.day) AS day, ap.phone IS NOT NULL AS ina, lp.phone IS NOT NULL AS inl
       FROM ap FULL JOIN lp ON ap.day = lp.day AND ap.phone = lp.phone),
days AS (SELECT day FROM a UNION SELECT day FROM l),
ac AS (SELECT day, count(*) AS n FROM a GROUP BY day), lc AS (SELECT day, count(*) AS n FROM l GROUP BY day),
pc AS (SELECT day, count(*) FILTER (WHERE ina AND inl) AS b, count(*) FILTER (WHERE ina AND NOT inl) AS ao,
              count(*) FILTER (WHERE inl AND NOT ina) AS lo FROM pj GROUP BY day)
SELECT d.day, CAST(coalesce(ac.n, 0) AS BIGINT) AS attempts, CAST(coalesce(lc.n, 0) AS BIGINT) AS log_calls,
    CAST(coalesce(pc.b, 0) AS BIGINT) AS phones_both, CAST(coalesce(pc.ao, 0) AS BIGINT) AS phones_attempts_only,
    CAST(coalesce(pc.lo, 0) AS BIGINT) AS phones_log_only
FROM days d LEFT JOIN ac ON d.day = ac.day LEFT JOIN lc ON d.day = lc.day LEFT JOIN pc ON d.day = pc.day
