-- Expected result of effective_contacts, in DuckDB SQL over the raw tables.
SELECT lr.phone, lr.doc_id, x.status, t.label, x.duration_s, x.call_ts
FROM lr JOIN latest x ON lr.phone = x.phone JOIN tax t ON x.status = t.status
WHERE t.contact_type = 'CONTACTOS EFECTIVOS' AND coalesce(x.duration_s, 0) >= 180
