-- Expected result of unmatched_sales, in DuckDB SQL over the raw tables.
SELECT * FROM sales_m WHERE sale_phone IS NULL OR sale_phone NOT IN (SELECT phone FROM leads)
