-- Expected result of write_lead_export_csv, in DuckDB SQL over the raw tables.
SELECT coalesce(period, '') AS period, coalesce(campaign, '') AS campaign, coalesce(phone, '') AS phone,
    coalesce(mobile, '') AS mobile, coalesce(doc_id, '') AS doc_id, coalesce(label, 'Sin Tipificacion') AS label,
    coalesce(best_status, '') AS status, coalesce(strftime(best_call_ts, '%Y-%m-%d %H:%M:%S'), '') AS call_ts,
    coalesce(CAST(attempts AS VARCHAR), '') AS attempts, CASE WHEN sold THEN 'SI' ELSE 'NO' END AS sold
FROM worked
