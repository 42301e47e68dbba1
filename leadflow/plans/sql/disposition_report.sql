-- Expected result of disposition_report, in DuckDB SQL over the raw tables.
WITH g AS (
    SELECT label, count(DISTINCT mobile) AS leads, sum(attempts) AS attempts, sum(ct) AS contacts,
             count(*) FILTER (WHERE sold) AS sales FROM worked GROUP BY label)
SELECT coalesce(label, 'Sin Tipificacion') AS label, CAST(leads AS BIGINT) AS leads, CAST(attempts AS BIGINT) AS attempts,
    CASE WHEN (leads) = 0 THEN NULL ELSE CAST(((200 * 1 * (attempts) + (leads)) // (2 * (leads))) AS DOUBLE) / 100 END AS attempts_per_lead, CAST(contacts AS BIGINT) AS contacts, CAST(sales AS BIGINT) AS sales,
    CASE WHEN (leads) = 0 THEN NULL ELSE CAST(((200 * 100 * (sales) + (leads)) // (2 * (leads))) AS DOUBLE) / 100 END AS conversion_pct
FROM g
