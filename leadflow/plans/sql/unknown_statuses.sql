-- Expected result of unknown_statuses, in DuckDB SQL over the raw tables.
SELECT 'dial_attempts' AS source, status, CAST(count(*) AS BIGINT) AS rows FROM dial_attempts
WHERE status IS NOT NULL AND status NOT IN (SELECT status FROM dispositions) GROUP BY status
UNION ALL
SELECT 'dialer_log', status, CAST(count(*) AS BIGINT) FROM dialer_log
WHERE status IS NOT NULL AND status NOT IN (SELECT status FROM dispositions) GROUP BY status
