-- Expected result of collapse_taxonomy, in DuckDB SQL over the raw tables.
SELECT * FROM tax
