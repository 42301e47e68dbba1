-- Expected result of hourly_contact_rate, in DuckDB SQL over the raw tables.
WITH x AS (SELECT DISTINCT * FROM dial_attempts WHERE campaign = 'HOME'),
g AS (SELECT CAST(isodow(call_ts) AS INTEGER) AS weekday, CAST(hour(call_ts) AS INTEGER) AS hour, count(*) AS attempts,
             sum(coalesce(contacted, 0)) AS contacted, sum(coalesce(effective, 0)) AS effective FROM x GROUP BY 1, 2)
SELECT weekday, hour, CAST(attempts AS BIGINT) AS attempts, CAST(contacted AS BIGINT) AS contacted, CAST(effective AS BIGINT) AS effective,
    CAST(contacted AS DOUBLE) / attempts AS contact_rate, CAST(effective AS DOUBLE) / attempts AS effective_rate FROM g
