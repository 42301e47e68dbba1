-- Expected result of dialer_calls_in_range, in DuckDB SQL over the raw tables.
SELECT * FROM dl
