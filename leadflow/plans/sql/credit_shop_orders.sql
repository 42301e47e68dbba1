WITH leads AS (SELECT DISTINCT phone, doc_id FROM lead_assignments WHERE strlen(phone) = 10),
holders AS (SELECT * FROM leads WHERE doc_id NOT IN ('0', '1', '9999999999')),
orders AS (SELECT DISTINCT order_id, phone, CASE WHEN doc_id NOT IN ('0', '1', '9999999999') THEN doc_id END AS doc_id FROM shop_orders),
typos AS (
    SELECT o.doc_id AS typed, h.phone
    FROM (SELECT DISTINCT doc_id FROM orders) o JOIN holders h
    ON abs(length(o.doc_id) - length(h.doc_id)) <= 1 AND damerau_levenshtein(o.doc_id, h.doc_id) = 1),
found AS (
    SELECT order_id, 1 AS test, l.phone FROM orders o JOIN leads l ON o.phone = l.phone
    UNION ALL SELECT order_id, 2, h.phone FROM orders o JOIN holders h ON o.doc_id = h.doc_id
    UNION ALL SELECT order_id, 3, t.phone FROM orders o JOIN typos t ON o.doc_id = t.typed),
first_test AS (SELECT order_id, min(test) AS test FROM found GROUP BY order_id),
counted AS (SELECT order_id, test, count(DISTINCT phone) AS leads, min(phone) AS phone FROM found JOIN first_test USING (order_id, test) GROUP BY ALL)
SELECT order_id, coalesce(['phone', 'document', 'typo'][test], 'none') AS match, coalesce(leads, 0) AS leads,
       CASE WHEN leads = 1 THEN c.phone END AS lead_phone
FROM (SELECT DISTINCT order_id FROM orders) LEFT JOIN counted c USING (order_id)
