-- Expected result of attempts_to_first_contact, in DuckDB SQL over the raw tables.
WITH d AS (
    SELECT DISTINCT * FROM calls),
tot AS (
    SELECT phone, count(*) AS n FROM d GROUP BY phone),
fc AS (
    SELECT phone, call_ts, call_id FROM (
        SELECT phone, call_ts, call_id, row_number() OVER (PARTITION BY phone ORDER BY call_ts, call_id) AS rn
        FROM d WHERE contacted = 1) WHERE rn = 1),
bf AS (
    SELECT fc.phone, count(x.call_id) AS n FROM fc LEFT JOIN d x ON x.phone = fc.phone
        AND (x.call_ts < fc.call_ts OR (x.call_ts = fc.call_ts AND x.call_id < fc.call_id)) GROUP BY fc.phone)
SELECT tot.phone, CAST(tot.n AS BIGINT) AS total_attempts,
    CAST(CASE WHEN fc.phone IS NULL THEN tot.n ELSE bf.n END AS BIGINT) AS attempts_before, fc.call_ts AS first_contact_ts
FROM tot LEFT JOIN fc ON tot.phone = fc.phone LEFT JOIN bf ON tot.phone = bf.phone
