-- Expected result of repeat_assignment_leads, in DuckDB SQL over the raw tables.
SELECT phone, CAST(count(DISTINCT period) AS BIGINT) AS periods, min(period) AS first_period, max(period) AS last_period,
    CAST(count(DISTINCT campaign) AS BIGINT) AS campaigns,
    phone IN (SELECT sale_phone FROM home_sales WHERE sale_phone IS NOT NULL) AS sold
FROM lead_assignments WHERE strlen(phone) = 10 GROUP BY phone HAVING count(DISTINCT period) >= 2
