-- Expected result of consolidate_sales, in DuckDB SQL over the raw tables.
SELECT phone, CAST(sale_rows AS BIGINT) AS sale_rows, first_sale_ts, plan, internet, voice, tv FROM sold
