-- Steps that the queries in sql/ share: July's leads, calls, sales and metrics, as each report needs them.
WITH calls AS (
    SELECT * FROM dial_attempts WHERE period = '202607' AND campaign = 'HOME' AND phone IS NOT NULL),
leads AS (
    SELECT phone, max(doc_id) AS doc_id FROM lead_assignments
    WHERE period = '202607' AND campaign = 'XSELL_MOBILE_NO_HOME' AND strlen(phone) = 10
    GROUP BY phone),
sales_m AS (
    SELECT * FROM home_sales WHERE sale_ts BETWEEN TIMESTAMP '2026-07-01 00:00:00' AND TIMESTAMP '2026-07-31 00:00:00'),
tax AS (
    SELECT status, max(label) AS label, max(contact_type) AS contact_type FROM dispositions GROUP BY status),
best AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT phone, status, managed, contacted, effective, priority, call_ts,
               row_number() OVER (PARTITION BY phone ORDER BY priority ASC NULLS FIRST, call_ts DESC NULLS LAST, status ASC NULLS FIRST, managed ASC NULLS FIRST, contacted ASC NULLS FIRST, effective ASC NULLS FIRST) AS rn
        FROM calls) WHERE rn = 1),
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
    FROM m GROUP BY phone),
lr AS (
    SELECT * FROM lead_assignments WHERE period = '202607' AND campaign = 'XSELL_MOBILE_NO_HOME' AND strlen(phone) = 10),
e AS (
    SELECT l.phone, l.doc_id, b.status, b.managed, b.contacted, b.effective, t.label,
           coalesce(b.managed, 0) AS mg, coalesce(b.contacted, 0) AS ct, coalesce(b.effective, 0) AS ef,
           translate(upper(t.label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS fl, s.phone IS NOT NULL AS sold, s.plan, s.internet, s.voice, s.tv,
           CASE WHEN s.plan IN ('5116', '5116_F') THEN '5116' WHEN s.plan IN ('5143', '5143_F') THEN '5143'
                ELSE 'other' END AS grp,
           coalesce(s.internet, 0) + coalesce(s.voice, 0) + coalesce(s.tv, 0) AS svc
    FROM leads l LEFT JOIN best b ON l.phone = b.phone LEFT JOIN tax t ON b.status = t.status
    LEFT JOIN sold s ON l.phone = s.phone),
att AS (
    SELECT phone, count(*) AS attempts FROM calls GROUP BY phone),
dl AS (
    SELECT * FROM dialer_log WHERE campaign_id = 'OBHOME01' AND call_ts >= TIMESTAMP '2026-07-01 00:00:00' AND call_ts < TIMESTAMP '2026-08-01 00:00:00'),
w AS (
    SELECT CAST(count(*) AS BIGINT) AS m1,
    CAST(coalesce(sum(mg), 0) AS BIGINT) AS m2,
    CAST(coalesce(sum(ct), 0) AS BIGINT) AS m3,
    CAST(coalesce(sum(ef), 0) AS BIGINT) AS m4,
    CAST(count(*) FILTER (WHERE ct = 1 AND ef = 0) AS BIGINT) AS m5,
    CAST(count(*) FILTER (WHERE mg = 1 AND ct = 0) AS BIGINT) AS m6,
    CAST(count(*) FILTER (WHERE sold AND grp = '5116' AND internet = 1) AS BIGINT) AS m7,
    CAST(coalesce(sum(svc) FILTER (WHERE sold AND grp = '5116'), 0) AS BIGINT) AS m8,
    CAST(count(*) FILTER (WHERE sold AND grp = '5143' AND internet = 1) AS BIGINT) AS m9,
    CAST(coalesce(sum(svc) FILTER (WHERE sold AND grp = '5143'), 0) AS BIGINT) AS m10,
    CAST(count(*) FILTER (WHERE sold AND grp = 'other' AND internet = 1) AS BIGINT) AS m11,
    CAST(coalesce(sum(svc) FILTER (WHERE sold AND grp = 'other'), 0) AS BIGINT) AS m12,
    CAST(count(*) FILTER (WHERE sold) AS BIGINT) AS m13,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%NO VENTA%', false))) AS BIGINT) AS m14,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA%', false))) AS BIGINT) AS m15,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRECIO%', false))) AS BIGINT) AS m16,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-INTERNET%', false) OR coalesce(fl LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRODUCTO%', false))) AS BIGINT) AS m17,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-TV%', false))) AS BIGINT) AS m18,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%MALA EXPERIENCIA%', false))) AS BIGINT) AS m19,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-VOZ%', false))) AS BIGINT) AS m20,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%CLIENTE PIDE NO VOLVER A LLAMAR%', false))) AS BIGINT) AS m21,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%YA TIENE SERVICIO%', false))) AS BIGINT) AS m22,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%PERMANENCIA ACTIVA%', false))) AS BIGINT) AS m23,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%CARTERA%', false))) AS BIGINT) AS m24,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%SIN COBERTURA%', false))) AS BIGINT) AS m25,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%DTH%', false))) AS BIGINT) AS m26,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%MINTIC%', false) AND coalesce(fl LIKE '%NO VENTA%', false))) AS BIGINT) AS m27,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%CORPORATIVO%', false))) AS BIGINT) AS m28,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%MEJORES PROMOCIONES%', false))) AS BIGINT) AS m29,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%DESCONFIA%', false))) AS BIGINT) AS m30,
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%90 DIAS%', false) OR coalesce(fl LIKE '%90 DIAS%', false))) AS BIGINT) AS m31 FROM e),
pp AS (
    SELECT DISTINCT phone FROM lead_assignments WHERE period = '202607' AND phone IS NOT NULL),
sm AS (
    SELECT DISTINCT mobile FROM (
        SELECT lr.mobile FROM sales_m s JOIN lr ON s.sale_phone = lr.phone
        UNION ALL
        SELECT lr.mobile FROM sales_m s JOIN lr ON s.doc_id = lr.doc_id
        WHERE s.sale_phone IS NULL OR s.sale_phone NOT IN (SELECT phone FROM pp))
    WHERE mobile IS NOT NULL),
worked AS (
    SELECT lr.*, t.label, b.status AS best_status, b.call_ts AS best_call_ts, a.attempts,
           coalesce(b.contacted, 0) AS ct, coalesce(b.effective, 0) AS ef,
           lr.mobile IN (SELECT mobile FROM sm) AS sold
    FROM lr JOIN best b ON lr.mobile = b.phone LEFT JOIN att a ON lr.mobile = a.phone
    LEFT JOIN tax t ON b.status = t.status),
catalog(metric_id, metric) AS (
    VALUES (1, 'Base Entregada'), (2, 'Base Gestionada'), (3, 'Base Contactada'), (4, 'Contactos Efectivos'), (5, 'Contactos No Efectivos'), (6, 'No Contactos'), (7, 'Ventas Hogares @ 5116'), (8, 'Ventas Servicios @ 5116'), (9, 'Ventas Hogares @ 5143'), (10, 'Ventas Servicios @ 5143'), (11, 'Ventas Hogares @ Otras Ptar'), (12, 'Ventas Servicios @ Otras Ptar'), (13, 'Venta'), (14, 'No Venta'), (15, 'No_Le_Parece_Atractiva_La_Oferta'), (16, 'Precio'), (17, 'Internet'), (18, 'Tv'), (19, 'Mala Experiencia Con Procesos De Claro'), (20, 'Voz'), (21, 'Cliente Pide No Volver A Llamar'), (22, 'Ya Tiene Servicio En Misma Direccion A Nombre De Otra Persona'), (23, 'Permanencia Activa Con Otro Operador'), (24, 'No Apto Cartera'), (25, 'Sin Cobertura'), (26, 'No Acepta DTH'), (27, 'Cliente Mintic'), (28, 'Cliente Corporativo'), (29, 'Mejores_Promociones'), (30, 'Cliente Desconfia De Tramites Telefonicos'), (31, 'Cliente Cancelo Antes De 90 Dias')),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT phone, status, duration_s, call_ts,
               row_number() OVER (PARTITION BY phone ORDER BY call_ts DESC NULLS LAST, status ASC NULLS FIRST,
                                  duration_s ASC NULLS FIRST) AS rn
        FROM dl WHERE phone IS NOT NULL) WHERE rn = 1)
