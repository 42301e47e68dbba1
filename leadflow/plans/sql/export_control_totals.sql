-- Expected result of export_control_totals, in DuckDB SQL over the raw tables.
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sold) AS BIGINT) AS sold_rows FROM worked
