-- Expected result of best_call, in DuckDB SQL over the raw tables.
SELECT * FROM best
