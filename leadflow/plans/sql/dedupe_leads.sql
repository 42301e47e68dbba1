-- Expected result of dedupe_leads, in DuckDB SQL over the raw tables.
SELECT phone, doc_id FROM leads
