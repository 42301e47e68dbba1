-- Expected result of streaming_hourly_dialer_counts, in DuckDB SQL over the raw tables.
SELECT d.campaign_id, date_trunc('hour', d.call_ts) AS hour, CAST(count(DISTINCT d.log_id) AS BIGINT) AS calls,
    CAST(count(DISTINCT d.log_id) FILTER (WHERE t.contact_type = 'CONTACTOS EFECTIVOS' AND coalesce(d.duration_s, 0) >= 180) AS BIGINT) AS long_effective
FROM dialer_log d LEFT JOIN tax t ON d.status = t.status GROUP BY 1, 2
