-- Expected result of shared_document_leads, in DuckDB SQL over the raw tables.
SELECT doc_id, CAST(count(*) AS BIGINT) AS phones FROM leads WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(*) >= 2
