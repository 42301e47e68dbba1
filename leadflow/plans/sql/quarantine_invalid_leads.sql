-- Expected result of quarantine_invalid_leads, in DuckDB SQL over the raw tables.
SELECT period, campaign, phone, mobile, doc_id,
    CASE WHEN phone IS NULL THEN 'phone_null' WHEN strlen(phone) <> 10 THEN 'phone_not_10_bytes' ELSE 'campaign_null' END AS reason
FROM lead_assignments WHERE phone IS NULL OR strlen(phone) <> 10 OR campaign IS NULL
