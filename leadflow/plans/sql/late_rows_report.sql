-- Expected result of late_rows_report, in DuckDB SQL over the raw tables.
SELECT 'lead_assignments' AS table_name, period, CAST(count(*) AS BIGINT) AS late FROM lead_assignments
WHERE loaded_at IS NOT NULL AND try_strptime(period, '%Y%m') IS NOT NULL AND loaded_at >= try_strptime(period, '%Y%m') GROUP BY period
UNION ALL
SELECT 'dial_attempts', period, CAST(count(*) AS BIGINT) FROM dial_attempts
WHERE call_ts IS NOT NULL AND strftime(call_ts, '%Y%m') <> period GROUP BY period
UNION ALL
SELECT 'home_sales', strftime(sale_ts, '%Y%m'), CAST(count(*) AS BIGINT) FROM home_sales
WHERE sale_ts IS NOT NULL AND sale_ts_alt IS NOT NULL AND strftime(sale_ts_alt, '%Y%m') <> strftime(sale_ts, '%Y%m') GROUP BY 2
