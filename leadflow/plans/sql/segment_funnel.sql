-- Expected result of segment_funnel, in DuckDB SQL over the raw tables.
WITH z AS (
    SELECT phone, max(segment) AS segment FROM lr GROUP BY phone)
SELECT z.segment, CAST(count(*) AS BIGINT) AS leads, CAST(sum(coalesce(b.managed, 0)) AS BIGINT) AS managed,
    CAST(sum(coalesce(b.contacted, 0)) AS BIGINT) AS contacted, CAST(sum(coalesce(b.effective, 0)) AS BIGINT) AS effective
FROM z LEFT JOIN best b ON z.phone = b.phone GROUP BY z.segment
