-- Expected result of disposition_trend_daily, in DuckDB SQL over the raw tables.
SELECT CAST(a.call_ts AS DATE) AS day, t.label, CAST(count(*) AS BIGINT) AS attempts,
    CAST(sum(coalesce(a.contacted, 0)) AS BIGINT) AS contacts, CAST(sum(coalesce(a.effective, 0)) AS BIGINT) AS effective
FROM dial_attempts a LEFT JOIN tax t ON a.status = t.status GROUP BY 1, 2
