-- Expected result of enrich_leads, in DuckDB SQL over the raw tables.
SELECT phone, doc_id, status, managed, contacted, effective, label, plan, internet, voice, tv, sold FROM e
