WITH worth AS (
    -- Expected result of dedupe_leads, in DuckDB SQL over the raw tables.
    WITH leads AS (
        SELECT phone, max(doc_id) AS doc_id FROM lead_assignments
        WHERE period = '202607' AND campaign = 'XSELL_MOBILE_NO_HOME' AND strlen(phone) = 10
        GROUP BY phone)
    SELECT phone, doc_id FROM leads
), sold AS (
    -- Expected result of attribute_sales, in DuckDB SQL over the raw tables.
    WITH leads AS (
        SELECT phone, max(doc_id) AS doc_id FROM lead_assignments
        WHERE period = '202607' AND campaign = 'XSELL_MOBILE_NO_HOME' AND strlen(phone) = 10
        GROUP BY phone),
    sales_m AS (
        SELECT * FROM home_sales WHERE sale_ts BETWEEN TIMESTAMP '2026-07-01 00:00:00' AND TIMESTAMP '2026-07-31 00:00:00'),
    m AS (
        SELECT l.phone, l.doc_id AS lead_doc, s.doc_id, s.plan, s.internet, s.voice, s.tv, s.sale_ts, 'phone' AS via
        FROM sales_m s JOIN leads l ON s.sale_phone = l.phone
        UNION ALL
        SELECT l.phone, l.doc_id, s.doc_id, s.plan, s.internet, s.voice, s.tv, s.sale_ts, 'document'
        FROM sales_m s JOIN leads l ON s.doc_id = l.doc_id
        WHERE s.sale_phone IS NULL OR s.sale_phone NOT IN (SELECT phone FROM leads)),
    sold AS (
        SELECT phone, count(*) AS sale_rows, min(sale_ts) AS first_sale_ts, max(plan) AS plan,
               max(internet) AS internet, max(voice) AS voice, max(tv) AS tv
        FROM m GROUP BY phone)
    SELECT phone, plan, internet, voice, tv FROM sold
), best AS (
    -- Expected result of best_call, in DuckDB SQL over the raw tables.
    WITH calls AS (
        SELECT * FROM dial_attempts WHERE period = '202607' AND campaign = 'HOME' AND phone IS NOT NULL),
    best AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT phone, status, managed, contacted, effective, priority, call_ts,
                   row_number() OVER (PARTITION BY phone ORDER BY priority ASC NULLS FIRST, call_ts DESC NULLS LAST, status ASC NULLS FIRST, managed ASC NULLS FIRST, contacted ASC NULLS FIRST, effective ASC NULLS FIRST) AS rn
            FROM calls) WHERE rn = 1)
    SELECT * FROM best
), tax AS (SELECT status, translate(upper(max(label)), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS label FROM dispositions GROUP BY status),
asked AS (SELECT phone FROM dial_attempts JOIN tax USING (status) WHERE contains(label, 'CLIENTE PIDE NO VOLVER A LLAMAR')),
dialled AS (SELECT phone, count(DISTINCT call_id) AS attempts, max(call_ts) AS last_call_ts FROM dial_attempts
            WHERE period = '202607' AND campaign = 'HOME' GROUP BY phone)
SELECT w.phone, w.doc_id, coalesce(attempts, 0) AS attempts, last_call_ts,
       row_number() OVER (ORDER BY coalesce(attempts, 0), last_call_ts, w.phone) AS call_order
FROM worth w LEFT JOIN dialled d ON d.phone = w.phone
WHERE NOT EXISTS (FROM sold s WHERE s.phone = w.phone) AND NOT EXISTS (FROM asked a WHERE a.phone = w.phone)
  AND NOT EXISTS (FROM best b WHERE b.phone = w.phone AND b.effective = 1)
