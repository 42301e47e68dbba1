-- Expected result of handling_time_by_contact_type, in DuckDB SQL over the raw tables.
WITH x AS (
    SELECT DISTINCT * FROM dialer_log)
SELECT t.contact_type, t.label, CAST(count(*) AS BIGINT) AS calls, CAST(count(x.duration_s) AS BIGINT) AS timed_calls,
    avg(x.duration_s) AS avg_duration_s, max(x.duration_s) AS max_duration_s
FROM x LEFT JOIN tax t ON x.status = t.status GROUP BY t.contact_type, t.label
