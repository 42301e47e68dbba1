-- Expected result of latest_lead_snapshot, in DuckDB SQL over the raw tables.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY period, campaign, phone
        ORDER BY loaded_at DESC NULLS LAST, doc_id DESC NULLS LAST, mobile DESC NULLS LAST,
            customer_name DESC NULLS LAST, address DESC NULLS LAST, zone DESC NULLS LAST, segment DESC NULLS LAST,
            arpu DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM lead_assignments WHERE phone IS NOT NULL AND campaign IS NOT NULL)) WHERE rn = 1
