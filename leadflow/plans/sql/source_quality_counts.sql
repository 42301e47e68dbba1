-- Expected result of source_quality_counts, in DuckDB SQL over the raw tables.
SELECT 'lead_assignments' AS table_name, 'phone_not_10_bytes' AS "check", CAST(count(*) FILTER (WHERE coalesce(strlen(phone), -1) <> 10) AS BIGINT) AS rows FROM lead_assignments
UNION ALL SELECT 'lead_assignments', 'doc_id_null', CAST(count(*) FILTER (WHERE doc_id IS NULL) AS BIGINT) FROM lead_assignments
UNION ALL SELECT 'lead_assignments', 'repeated_row', CAST((SELECT count(*) FROM lead_assignments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lead_assignments)) AS BIGINT)
UNION ALL SELECT 'dial_attempts', 'phone_null', CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) FROM dial_attempts
UNION ALL SELECT 'dial_attempts', 'status_unknown', CAST(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN (SELECT status FROM dispositions)) AS BIGINT) FROM dial_attempts
UNION ALL SELECT 'dial_attempts', 'repeated_row', CAST((SELECT count(*) FROM dial_attempts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dial_attempts)) AS BIGINT)
UNION ALL SELECT 'dial_attempts', 'period_mismatch', CAST(count(*) FILTER (WHERE period <> strftime(call_ts, '%Y%m')) AS BIGINT) FROM dial_attempts
UNION ALL SELECT 'dialer_log', 'phone_null', CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) FROM dialer_log
UNION ALL SELECT 'dialer_log', 'duration_null', CAST(count(*) FILTER (WHERE duration_s IS NULL) AS BIGINT) FROM dialer_log
UNION ALL SELECT 'dialer_log', 'repeated_row', CAST((SELECT count(*) FROM dialer_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dialer_log)) AS BIGINT)
UNION ALL SELECT 'home_sales', 'sale_phone_null', CAST(count(*) FILTER (WHERE sale_phone IS NULL) AS BIGINT) FROM home_sales
UNION ALL SELECT 'home_sales', 'sale_phone_not_10_bytes', CAST(count(*) FILTER (WHERE coalesce(strlen(sale_phone), -1) <> 10) AS BIGINT) FROM home_sales
UNION ALL SELECT 'home_sales', 'repeated_row', CAST((SELECT count(*) FROM home_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM home_sales)) AS BIGINT)
