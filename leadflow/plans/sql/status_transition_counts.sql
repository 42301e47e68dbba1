-- Expected result of status_transition_counts, in DuckDB SQL over the raw tables.
WITH d AS (
    SELECT DISTINCT * FROM calls),
s AS (
    SELECT status AS to_status, lag(status) OVER w AS from_status, row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY phone ORDER BY call_ts, call_id))
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions FROM s WHERE rn > 1 GROUP BY from_status, to_status
