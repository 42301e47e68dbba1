-- Expected result of dedupe_dial_attempts, in DuckDB SQL over the raw tables.
SELECT DISTINCT * FROM dial_attempts
