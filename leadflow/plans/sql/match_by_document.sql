-- Expected result of match_by_document, in DuckDB SQL over the raw tables.
SELECT phone, lead_doc AS doc_id, plan, internet, voice, tv, sale_ts FROM m WHERE via = 'document'
