-- Expected result of attempts_histogram, in DuckDB SQL over the raw tables.
SELECT CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts, CAST(count(*) AS BIGINT) AS leads
FROM leads l LEFT JOIN att a ON l.phone = a.phone GROUP BY 1
