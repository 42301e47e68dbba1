-- Expected result of bucket_plans, in DuckDB SQL over the raw tables.
SELECT sale_phone, plan,
    CASE WHEN plan IN ('5116', '5116_F') THEN '5116' WHEN plan IN ('5143', '5143_F') THEN '5143' ELSE 'other' END AS plan_group,
    CAST(coalesce(internet, 0) + coalesce(voice, 0) + coalesce(tv, 0) AS INTEGER) AS services
FROM home_sales
