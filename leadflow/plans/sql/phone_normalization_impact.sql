-- Expected result of phone_normalization_impact, in DuckDB SQL over the raw tables.
WITH x AS (SELECT period, phone, strlen(phone) = 10 AS valid,
    regexp_full_match(regexp_replace(regexp_replace(phone, ' ', '', 'g'), '^\+57', ''), '[0-9]{10}') AS clean FROM lead_assignments)
SELECT period, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid,
    CAST(count(*) FILTER (WHERE phone IS NOT NULL AND NOT valid AND clean) AS BIGINT) AS recoverable
FROM x GROUP BY period
