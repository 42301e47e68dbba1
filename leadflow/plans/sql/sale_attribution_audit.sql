-- Expected result of sale_attribution_audit, in DuckDB SQL over the raw tables.
WITH dc AS (
    SELECT doc_id, count(*) AS n FROM leads WHERE doc_id IS NOT NULL GROUP BY doc_id)
SELECT s.sale_phone, s.doc_id, s.sale_ts, s.plan,
    CASE WHEN coalesce(s.sale_phone IN (SELECT phone FROM leads), false) THEN 'phone'
         WHEN dc.n IS NOT NULL THEN 'document' ELSE 'none' END AS match,
    CAST(CASE WHEN coalesce(s.sale_phone IN (SELECT phone FROM leads), false) THEN 1 ELSE coalesce(dc.n, 0) END AS BIGINT) AS leads_credited
FROM sales_m s LEFT JOIN dc ON s.doc_id = dc.doc_id
