WITH best AS (
    -- Expected result of best_call, in DuckDB SQL over the raw tables.
    WITH calls AS (
        SELECT * FROM dial_attempts WHERE period = '202607' AND campaign = 'HOME' AND phone IS NOT NULL),
    best AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT phone, status, managed, contacted, effective, priority, call_ts,
                   row_number() OVER (PARTITION BY phone ORDER BY priority ASC NULLS FIRST, call_ts DESC NULLS LAST, status ASC NULLS FIRST, managed ASC NULLS FIRST, contacted ASC NULLS FIRST, effective ASC NULLS FIRST) AS rn
            FROM calls) WHERE rn = 1)
    SELECT * FROM best
), groups(campaign, name, plans) AS (VALUES
    ('XSELL_MOBILE_NO_HOME', 'A', ['5116', '5116_F']), ('XSELL_MOBILE_NO_HOME', 'B', ['5143', '5143_F', '900']),
    ('XSELL_MOBILE_NO_HOME', 'other', NULL), ('XSELL_PREPAID_HOME', 'C', ['5120', '5201']), ('XSELL_PREPAID_HOME', 'other', NULL)),
reasons(campaign, name, pattern) AS (VALUES
    ('XSELL_MOBILE_NO_HOME', 'PRICE', 'PRECIO'), ('XSELL_MOBILE_NO_HOME', 'RIVAL', 'OTRO OPERADOR|MEJORES PROMOCIONES'),
    ('XSELL_PREPAID_HOME', 'MINTIC', 'MINTIC.*NO VENTA|NO VENTA.*MINTIC')),
leads AS (SELECT campaign, phone, max(doc_id) AS doc_id FROM lead_assignments
          WHERE period = '202607' AND strlen(phone) = 10 AND campaign IN (SELECT campaign FROM groups) GROUP BY ALL),
sales AS (SELECT * FROM home_sales WHERE sale_ts BETWEEN TIMESTAMP '2026-07-01' AND TIMESTAMP '2026-07-31'),
credited AS (
    SELECT campaign, phone, plan, internet, voice, tv FROM leads JOIN sales ON sale_phone = phone
    UNION ALL
    SELECT l.campaign, l.phone, plan, internet, voice, tv FROM leads l JOIN sales s ON s.doc_id = l.doc_id
    WHERE NOT EXISTS (FROM leads k WHERE k.campaign = l.campaign AND k.phone = s.sale_phone)),
sold AS (SELECT campaign, phone, max(plan) AS plan, max(internet) AS internet, max(voice) AS voice, max(tv) AS tv
         FROM credited GROUP BY ALL),
tax AS (SELECT status, translate(upper(max(label)), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS label FROM dispositions GROUP BY status),
called AS (SELECT l.campaign, coalesce(managed, 0) AS m, coalesce(contacted, 0) AS c, coalesce(effective, 0) AS e, label
           FROM leads l LEFT JOIN best USING (phone) LEFT JOIN tax USING (status)),
funnel AS (SELECT campaign, unnest([
               {'name': 'delivered', 'value': 1}, {'name': 'managed', 'value': m}, {'name': 'contacted', 'value': c},
               {'name': 'effective', 'value': e}, {'name': 'contacted_not_effective', 'value': (c = 1 AND e = 0)::int},
               {'name': 'managed_not_contacted', 'value': (m = 1 AND c = 0)::int}]) AS f FROM called),
grouped AS (SELECT *, coalesce((SELECT name FROM groups g WHERE g.campaign = s.campaign AND list_contains(plans, s.plan)), 'other') AS name
            FROM sold s)
SELECT campaign, 'funnel', f.name, sum(f.value)::bigint FROM funnel GROUP BY ALL
UNION ALL
SELECT g.campaign, 'households', g.name, count(*) FILTER (internet = 1) FROM groups g LEFT JOIN grouped USING (campaign, name) GROUP BY ALL
UNION ALL
SELECT g.campaign, 'services', g.name, coalesce(sum(coalesce(internet, 0) + coalesce(voice, 0) + coalesce(tv, 0)), 0)::bigint
FROM groups g LEFT JOIN grouped USING (campaign, name) GROUP BY ALL
UNION ALL
SELECT r.campaign, 'reason', r.name, count(*) FILTER (e = 1 AND regexp_matches(label, pattern)) FROM reasons r LEFT JOIN called USING (campaign) GROUP BY ALL
