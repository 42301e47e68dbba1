-- Expected result of disposition_report_simple, in DuckDB SQL over the raw tables.
WITH w AS (
    SELECT l.mobile, t.label, coalesce(b.contacted, 0) AS ct,
           l.mobile IN (SELECT sale_phone FROM home_sales WHERE sale_phone IS NOT NULL) AS sold
    FROM lead_assignments l JOIN best b ON l.mobile = b.phone LEFT JOIN tax t ON b.status = t.status
    WHERE l.period = '202607'),
g AS (
    SELECT label, count(DISTINCT mobile) AS leads, count(*) AS attempts, sum(ct) AS contacts,
             count(*) FILTER (WHERE sold) AS sales FROM w GROUP BY label)
SELECT label, CAST(leads AS BIGINT) AS leads, CAST(attempts AS BIGINT) AS attempts, CASE WHEN (leads) = 0 THEN NULL ELSE CAST(((200 * 1 * (attempts) + (leads)) // (2 * (leads))) AS DOUBLE) / 100 END AS attempts_per_lead,
    CAST(contacts AS BIGINT) AS contacts, CAST(sales AS BIGINT) AS sales, CASE WHEN (leads) = 0 THEN NULL ELSE CAST(((200 * 100 * (sales) + (leads)) // (2 * (leads))) AS DOUBLE) / 100 END AS conversion_pct
FROM g
