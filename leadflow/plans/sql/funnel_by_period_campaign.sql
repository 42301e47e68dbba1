-- Expected result of funnel_by_period_campaign, in DuckDB SQL over the raw tables.
WITH g AS (SELECT DISTINCT period, campaign FROM lead_assignments WHERE period IS NOT NULL AND campaign IS NOT NULL),
l AS (SELECT DISTINCT period, campaign, phone FROM lead_assignments WHERE campaign IS NOT NULL AND strlen(phone) = 10),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period, phone ORDER BY priority ASC NULLS FIRST, call_ts DESC NULLS LAST, status ASC NULLS FIRST, managed ASC NULLS FIRST, contacted ASC NULLS FIRST, effective ASC NULLS FIRST) AS rn
        FROM dial_attempts WHERE campaign = 'HOME' AND phone IS NOT NULL) WHERE rn = 1)
SELECT g.period, g.campaign, CAST(count(l.phone) AS BIGINT) AS leads,
    CAST(coalesce(sum(coalesce(b.managed, 0)), 0) AS BIGINT) AS managed,
    CAST(coalesce(sum(coalesce(b.contacted, 0)), 0) AS BIGINT) AS contacted,
    CAST(coalesce(sum(coalesce(b.effective, 0)), 0) AS BIGINT) AS effective
FROM g LEFT JOIN l ON g.period = l.period AND g.campaign = l.campaign
LEFT JOIN b ON l.period = b.period AND l.phone = b.phone
GROUP BY g.period, g.campaign
