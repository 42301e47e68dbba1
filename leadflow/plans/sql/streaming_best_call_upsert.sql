-- Expected result of streaming_best_call_upsert, in DuckDB SQL over the raw tables.
SELECT * FROM best
