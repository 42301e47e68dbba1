-- Expected result of sales_by_plan_group, in DuckDB SQL over the raw tables.
SELECT '5116' AS plan_group, m7 AS households, m8 AS services FROM w
UNION ALL SELECT '5143', m9, m10 FROM w
UNION ALL SELECT 'other', m11, m12 FROM w
UNION ALL SELECT 'all', m13, CAST(NULL AS BIGINT) FROM w
