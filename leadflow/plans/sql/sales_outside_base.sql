-- Expected result of sales_outside_base, in DuckDB SQL over the raw tables.
SELECT * FROM sales_m
WHERE (sale_phone IS NULL OR sale_phone NOT IN (SELECT phone FROM leads))
  AND (doc_id IS NULL OR doc_id NOT IN (SELECT doc_id FROM leads WHERE doc_id IS NOT NULL))
