-- Expected result of backfill_periods, in DuckDB SQL over the raw tables.
WITH periods AS (
    SELECT DISTINCT period FROM lead_assignments WHERE period IS NOT NULL),
leads AS (
    SELECT period, phone, max(doc_id) AS doc_id FROM lead_assignments
          WHERE campaign = 'XSELL_MOBILE_NO_HOME' AND strlen(phone) = 10 GROUP BY period, phone),
best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period, phone ORDER BY priority ASC NULLS FIRST, call_ts DESC NULLS LAST, status ASC NULLS FIRST, managed ASC NULLS FIRST, contacted ASC NULLS FIRST, effective ASC NULLS FIRST) AS rn
         FROM dial_attempts WHERE campaign = 'HOME' AND phone IS NOT NULL) WHERE rn = 1),
sales_p AS (
    SELECT *, strftime(sale_ts, '%Y%m') AS period FROM home_sales
            WHERE sale_ts IS NOT NULL AND sale_ts <= CAST(last_day(sale_ts) AS TIMESTAMP)),
m AS (
    SELECT l.period, l.phone, s.plan, s.internet, s.voice, s.tv FROM sales_p s JOIN leads l ON s.period = l.period AND s.sale_phone = l.phone
      UNION ALL
      SELECT l.period, l.phone, s.plan, s.internet, s.voice, s.tv FROM sales_p s JOIN leads l ON s.period = l.period AND s.doc_id = l.doc_id
      WHERE NOT EXISTS (SELECT 1 FROM leads x WHERE x.period = s.period AND x.phone = s.sale_phone)),
sold AS (
    SELECT period, phone, max(plan) AS plan, max(internet) AS internet, max(voice) AS voice, max(tv) AS tv FROM m GROUP BY period, phone),
e AS (
    SELECT l.period, coalesce(b.managed, 0) AS mg, coalesce(b.contacted, 0) AS ct, coalesce(b.effective, 0) AS ef,
        translate(upper(t.label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS fl, s.phone IS NOT NULL AS sold, s.internet,
        CASE WHEN s.plan IN ('5116', '5116_F') THEN '5116' WHEN s.plan IN ('5143', '5143_F') THEN '5143' ELSE 'other' END AS grp,
        coalesce(s.internet, 0) + coalesce(s.voice, 0) + coalesce(s.tv, 0) AS svc
      FROM leads l LEFT JOIN best b ON l.period = b.period AND l.phone = b.phone LEFT JOIN tax t ON b.status = t.status
      LEFT JOIN sold s ON l.period = s.period AND l.phone = s.phone),
w AS (
    SELECT period, CAST(count(*) AS BIGINT) AS m1,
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
    CAST(count(*) FILTER (WHERE ef = 1 AND (coalesce(fl LIKE '%90 DIAS%', false) OR coalesce(fl LIKE '%90 DIAS%', false))) AS BIGINT) AS m31 FROM e GROUP BY period)
SELECT p.period, CAST(c.metric_id AS INTEGER) AS metric_id, c.metric,
    CAST(coalesce(CASE c.metric_id WHEN 1 THEN w.m1 WHEN 2 THEN w.m2 WHEN 3 THEN w.m3 WHEN 4 THEN w.m4 WHEN 5 THEN w.m5 WHEN 6 THEN w.m6 WHEN 7 THEN w.m7 WHEN 8 THEN w.m8 WHEN 9 THEN w.m9 WHEN 10 THEN w.m10 WHEN 11 THEN w.m11 WHEN 12 THEN w.m12 WHEN 13 THEN w.m13 WHEN 14 THEN w.m14 WHEN 15 THEN w.m15 WHEN 16 THEN w.m16 WHEN 17 THEN w.m17 WHEN 18 THEN w.m18 WHEN 19 THEN w.m19 WHEN 20 THEN w.m20 WHEN 21 THEN w.m21 WHEN 22 THEN w.m22 WHEN 23 THEN w.m23 WHEN 24 THEN w.m24 WHEN 25 THEN w.m25 WHEN 26 THEN w.m26 WHEN 27 THEN w.m27 WHEN 28 THEN w.m28 WHEN 29 THEN w.m29 WHEN 30 THEN w.m30 WHEN 31 THEN w.m31 END, 0) AS BIGINT) AS value
FROM periods p LEFT JOIN w ON p.period = w.period CROSS JOIN catalog c
