-- Expected result of long_effective_calls, in DuckDB SQL over the raw tables.
SELECT d.log_id, d.phone, d.status, d.duration_s, d.call_ts
FROM dl d LEFT JOIN tax t ON d.status = t.status
WHERE t.contact_type = 'CONTACTOS EFECTIVOS' AND coalesce(d.duration_s, 0) >= 180
