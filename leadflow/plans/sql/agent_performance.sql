-- Expected result of agent_performance, in DuckDB SQL over the raw tables.
WITH x AS (
    SELECT DISTINCT * FROM dl WHERE agent_user IS NOT NULL)
SELECT x.agent_user, CAST(count(*) AS BIGINT) AS calls,
    CAST(count(*) FILTER (WHERE t.contact_type = 'CONTACTOS EFECTIVOS') AS BIGINT) AS effective,
    CAST(count(*) FILTER (WHERE t.contact_type = 'CONTACTOS EFECTIVOS' AND x.duration_s >= 180) AS BIGINT) AS long_effective,
    avg(x.duration_s) AS avg_duration_s, CAST(sum(x.duration_s) AS BIGINT) AS talk_s
FROM x LEFT JOIN tax t ON x.status = t.status GROUP BY x.agent_user
