-- Expected result of reason_by_zone, in DuckDB SQL over the raw tables.
WITH ez AS (
    SELECT z.zone, e.fl FROM e JOIN (SELECT phone, max(zone) AS zone FROM lead_assignments
        WHERE period = '202607' AND campaign = 'XSELL_MOBILE_NO_HOME' AND strlen(phone) = 10 GROUP BY phone) z ON e.phone = z.phone
    WHERE e.ef = 1),
r AS (
    SELECT zone, 14 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%NO VENTA%', false))
UNION ALL
SELECT zone, 15 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA%', false))
UNION ALL
SELECT zone, 16 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRECIO%', false))
UNION ALL
SELECT zone, 17 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-INTERNET%', false) OR coalesce(fl LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRODUCTO%', false))
UNION ALL
SELECT zone, 18 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-TV%', false))
UNION ALL
SELECT zone, 19 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%MALA EXPERIENCIA%', false))
UNION ALL
SELECT zone, 20 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-VOZ%', false))
UNION ALL
SELECT zone, 21 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%CLIENTE PIDE NO VOLVER A LLAMAR%', false))
UNION ALL
SELECT zone, 22 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%YA TIENE SERVICIO%', false))
UNION ALL
SELECT zone, 23 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%PERMANENCIA ACTIVA%', false))
UNION ALL
SELECT zone, 24 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%CARTERA%', false))
UNION ALL
SELECT zone, 25 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%SIN COBERTURA%', false))
UNION ALL
SELECT zone, 26 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%DTH%', false))
UNION ALL
SELECT zone, 27 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%MINTIC%', false) AND coalesce(fl LIKE '%NO VENTA%', false))
UNION ALL
SELECT zone, 28 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%CORPORATIVO%', false))
UNION ALL
SELECT zone, 29 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%MEJORES PROMOCIONES%', false))
UNION ALL
SELECT zone, 30 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%DESCONFIA%', false))
UNION ALL
SELECT zone, 31 AS metric_id FROM ez WHERE (coalesce(fl LIKE '%90 DIAS%', false) OR coalesce(fl LIKE '%90 DIAS%', false)))
SELECT zone, CAST(metric_id AS INTEGER) AS metric_id, CAST(count(*) AS BIGINT) AS leads FROM r GROUP BY zone, metric_id
