-- Expected result of tag_reasons, in DuckDB SQL over the raw tables.
SELECT status, label, list_filter([CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%NO VENTA%', false)) THEN 14 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA%', false)) THEN 15 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRECIO%', false)) THEN 16 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-INTERNET%', false) OR coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRODUCTO%', false)) THEN 17 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-TV%', false)) THEN 18 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%MALA EXPERIENCIA%', false)) THEN 19 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-VOZ%', false)) THEN 20 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%CLIENTE PIDE NO VOLVER A LLAMAR%', false)) THEN 21 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%YA TIENE SERVICIO%', false)) THEN 22 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%PERMANENCIA ACTIVA%', false)) THEN 23 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%CARTERA%', false)) THEN 24 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%SIN COBERTURA%', false)) THEN 25 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%DTH%', false)) THEN 26 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%MINTIC%', false) AND coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%NO VENTA%', false)) THEN 27 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%CORPORATIVO%', false)) THEN 28 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%MEJORES PROMOCIONES%', false)) THEN 29 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%DESCONFIA%', false)) THEN 30 END, CASE WHEN (coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%90 DIAS%', false) OR coalesce(translate(upper(label), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') LIKE '%90 DIAS%', false)) THEN 31 END], lambda x: x IS NOT NULL) AS reasons FROM tax
