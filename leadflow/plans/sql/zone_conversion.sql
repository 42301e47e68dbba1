-- Expected result of zone_conversion, in DuckDB SQL over the raw tables.
WITH z AS (
    SELECT phone, max(zone) AS zone FROM lr GROUP BY phone),
g AS (
    SELECT z.zone, count(*) AS leads, count(*) FILTER (WHERE coalesce(b.effective, 0) = 1) AS effective,
             count(*) FILTER (WHERE s.phone IS NOT NULL) AS sold
      FROM z LEFT JOIN best b ON z.phone = b.phone LEFT JOIN sold s ON z.phone = s.phone GROUP BY z.zone)
SELECT zone, CAST(leads AS BIGINT) AS leads, CAST(effective AS BIGINT) AS effective, CAST(sold AS BIGINT) AS sold,
    CASE WHEN (leads) = 0 THEN NULL ELSE CAST(((200 * 100 * (sold) + (leads)) // (2 * (leads))) AS DOUBLE) / 100 END AS conversion_pct FROM g
