-- Expected result of lead_export, in DuckDB SQL over the raw tables.
SELECT period, campaign, phone, mobile, doc_id, customer_name, address, zone, segment, arpu, loaded_at,
    coalesce(label, 'Sin Tipificacion') AS label, best_status AS status, best_call_ts AS call_ts,
    CAST(attempts AS BIGINT) AS attempts, CAST(ct AS INTEGER) AS contacted, CAST(ef AS INTEGER) AS effective,
    CASE WHEN sold THEN 'SI' ELSE 'NO' END AS sold
FROM worked ORDER BY phone
