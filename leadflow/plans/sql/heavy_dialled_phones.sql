-- Expected result of heavy_dialled_phones, in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT * FROM dial_attempts WHERE phone IS NOT NULL),
p AS (SELECT phone, count(*) AS attempts FROM d GROUP BY phone)
SELECT phone, CAST(attempts AS BIGINT) AS attempts, CAST(attempts AS DOUBLE) / (SELECT count(*) FROM d) AS share
FROM p ORDER BY attempts DESC, phone ASC LIMIT 20
