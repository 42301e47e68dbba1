-- Expected result of metrics_wide, in DuckDB SQL over the raw tables.
SELECT *, m7 + m9 + m11 AS households_total, m8 + m10 + m12 AS services_total FROM w
