-- Expected result of sales_origin, in DuckDB SQL over the raw tables.
SELECT 'XSELL_HOME' AS campaign, plan, CAST(count(*) AS BIGINT) AS total_sales,
    CAST(count(*) FILTER (WHERE phone IN (SELECT phone FROM leads)) AS BIGINT) AS in_base,
    CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(((200 * 100 * (count(*) FILTER (WHERE phone IN (SELECT phone FROM leads))) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS in_base_pct,
    CAST(count(*) - count(*) FILTER (WHERE phone IN (SELECT phone FROM leads)) AS BIGINT) AS out_of_base,
    CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(((200 * 100 * (count(*) - count(*) FILTER (WHERE phone IN (SELECT phone FROM leads))) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS out_of_base_pct
FROM sold GROUP BY plan
