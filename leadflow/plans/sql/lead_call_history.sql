-- Expected result of lead_call_history, in DuckDB SQL over the raw tables.
WITH d AS (
    SELECT DISTINCT * FROM calls)
SELECT phone, list(status ORDER BY call_ts, call_id) AS statuses, min(call_ts) AS first_ts, max(call_ts) AS last_ts
FROM d GROUP BY phone
