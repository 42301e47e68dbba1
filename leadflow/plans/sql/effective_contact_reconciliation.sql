-- Expected result of effective_contact_reconciliation, in DuckDB SQL over the raw tables.
WITH ec AS (
    SELECT lr.phone FROM lr JOIN latest x ON lr.phone = x.phone JOIN tax t ON x.status = t.status
    WHERE t.contact_type = 'CONTACTOS EFECTIVOS' AND coalesce(x.duration_s, 0) >= 180)
SELECT CAST((SELECT coalesce(sum(coalesce(b.effective, 0)), 0) FROM leads l LEFT JOIN best b ON l.phone = b.phone) AS BIGINT) AS flag_effective,
    CAST((SELECT count(*) FROM ec) AS BIGINT) AS long_effective_rows,
    CAST((SELECT count(DISTINCT phone) FROM ec) AS BIGINT) AS long_effective_phones,
    CAST((SELECT count(*) FROM leads l JOIN best b ON l.phone = b.phone WHERE b.effective = 1
          AND l.phone IN (SELECT phone FROM ec)) AS BIGINT) AS both_phones
