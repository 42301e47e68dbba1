-- Expected result of funnel_counts, in DuckDB SQL over the raw tables.
SELECT m1 AS delivered, m2 AS managed, m3 AS contacted, m4 AS effective, m5 AS contacted_not_effective, m6 AS managed_not_contacted FROM w
