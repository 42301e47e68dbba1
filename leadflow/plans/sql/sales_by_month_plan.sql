-- Expected result of sales_by_month_plan, in DuckDB SQL over the raw tables.
SELECT strftime(sale_ts, '%Y%m') AS month,
    CASE WHEN plan IN ('5116', '5116_F') THEN '5116' WHEN plan IN ('5143', '5143_F') THEN '5143' ELSE 'other' END AS plan_group,
    CAST(count(*) AS BIGINT) AS sale_rows, CAST(count(*) FILTER (WHERE internet = 1) AS BIGINT) AS households,
    CAST(sum(coalesce(internet, 0) + coalesce(voice, 0) + coalesce(tv, 0)) AS BIGINT) AS services
FROM home_sales WHERE sale_ts IS NOT NULL GROUP BY 1, 2
