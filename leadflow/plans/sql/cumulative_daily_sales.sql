-- Expected result of cumulative_daily_sales, in DuckDB SQL over the raw tables.
WITH cal AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2026-07-01', TIMESTAMP '2026-07-31', INTERVAL 1 DAY) t(d)),
pd AS (
    SELECT CAST(first_sale_ts AS DATE) AS day, count(*) AS n FROM sold GROUP BY 1),
x AS (
    SELECT cal.day, coalesce(pd.n, 0) AS sold FROM cal LEFT JOIN pd ON cal.day = pd.day)
SELECT day, CAST(sold AS BIGINT) AS sold, CAST(sum(sold) OVER (ORDER BY day) AS BIGINT) AS cumulative FROM x
