-- Expected result of count_attempts, in DuckDB SQL over the raw tables.
SELECT phone, CAST(attempts AS BIGINT) AS attempts FROM att
