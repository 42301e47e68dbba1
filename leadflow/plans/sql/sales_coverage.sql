-- Expected result of sales_coverage, in DuckDB SQL over the raw tables.
WITH s AS (SELECT * FROM home_sales WHERE sale_ts_alt BETWEEN TIMESTAMP '2026-07-01 00:00:00' AND TIMESTAMP '2026-07-31 00:00:00'),
mob AS (SELECT DISTINCT mobile FROM lead_assignments WHERE period = '202607' AND mobile IS NOT NULL),
f AS (SELECT plan, sale_phone IS NOT NULL AS counted, sale_phone IN (SELECT mobile FROM mob) AS hit FROM s),
g AS (SELECT plan, count(*) FILTER (WHERE counted) AS total, count(*) FILTER (WHERE counted AND hit) AS inb FROM f GROUP BY plan)
SELECT 'XSELL_HOME' AS campaign, plan, CAST(total AS BIGINT) AS total_sales, CAST(inb AS BIGINT) AS in_base,
    CASE WHEN (total) = 0 THEN NULL ELSE CAST(((200 * 100 * (inb) + (total)) // (2 * (total))) AS DOUBLE) / 100 END AS in_base_pct, CAST(total - inb AS BIGINT) AS out_of_base, CASE WHEN (total) = 0 THEN NULL ELSE CAST(((200 * 100 * (total - inb) + (total)) // (2 * (total))) AS DOUBLE) / 100 END AS out_of_base_pct
FROM g
