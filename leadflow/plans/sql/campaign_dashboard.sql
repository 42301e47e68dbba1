-- Expected result of campaign_dashboard, in DuckDB SQL over the raw tables.
SELECT CAST(c.metric_id AS INTEGER) AS metric_id, c.metric, CAST(CASE c.metric_id WHEN 1 THEN m1 WHEN 2 THEN m2 WHEN 3 THEN m3 WHEN 4 THEN m4 WHEN 5 THEN m5 WHEN 6 THEN m6 WHEN 7 THEN m7 WHEN 8 THEN m8 WHEN 9 THEN m9 WHEN 10 THEN m10 WHEN 11 THEN m11 WHEN 12 THEN m12 WHEN 13 THEN m13 WHEN 14 THEN m14 WHEN 15 THEN m15 WHEN 16 THEN m16 WHEN 17 THEN m17 WHEN 18 THEN m18 WHEN 19 THEN m19 WHEN 20 THEN m20 WHEN 21 THEN m21 WHEN 22 THEN m22 WHEN 23 THEN m23 WHEN 24 THEN m24 WHEN 25 THEN m25 WHEN 26 THEN m26 WHEN 27 THEN m27 WHEN 28 THEN m28 WHEN 29 THEN m29 WHEN 30 THEN m30 WHEN 31 THEN m31 END AS BIGINT) AS value FROM w, catalog c
