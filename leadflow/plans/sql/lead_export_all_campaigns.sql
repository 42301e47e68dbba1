-- Expected result of lead_export_all_campaigns, in DuckDB SQL over the raw tables.
WITH lr AS (
    SELECT * FROM lead_assignments WHERE period = '202607' AND campaign IS NOT NULL AND strlen(phone) = 10),
smc AS (
    SELECT DISTINCT campaign, mobile FROM (
        SELECT lr.campaign, lr.mobile FROM sales_m s JOIN lr ON s.sale_phone = lr.phone
        UNION ALL
        SELECT lr.campaign, lr.mobile FROM sales_m s JOIN lr ON s.doc_id = lr.doc_id
        WHERE s.sale_phone IS NULL OR s.sale_phone NOT IN (SELECT phone FROM pp))
    WHERE mobile IS NOT NULL)
SELECT lr.campaign, lr.phone, lr.mobile, coalesce(t.label, 'Sin Tipificacion') AS label, CAST(a.attempts AS BIGINT) AS attempts,
    CAST(coalesce(b.contacted, 0) AS INTEGER) AS contacted, CAST(coalesce(b.effective, 0) AS INTEGER) AS effective,
    CASE WHEN EXISTS (SELECT 1 FROM smc WHERE smc.campaign = lr.campaign AND smc.mobile = lr.mobile) THEN 'SI' ELSE 'NO' END AS sold
FROM lr JOIN best b ON lr.mobile = b.phone LEFT JOIN att a ON lr.mobile = a.phone LEFT JOIN tax t ON b.status = t.status
