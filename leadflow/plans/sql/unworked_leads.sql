-- Expected result of unworked_leads, in DuckDB SQL over the raw tables.
SELECT phone, doc_id FROM leads WHERE phone NOT IN (SELECT phone FROM calls)
