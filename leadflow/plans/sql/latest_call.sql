-- Expected result of latest_call, in DuckDB SQL over the raw tables.
SELECT phone, status, duration_s, call_ts FROM latest
