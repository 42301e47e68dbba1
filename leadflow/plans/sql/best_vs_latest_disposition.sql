-- Expected result of best_vs_latest_disposition, in DuckDB SQL over the raw tables.
SELECT l.phone, b.status AS best_status, x.status AS latest_status,
    coalesce(b.status = x.status, false) AS same
FROM leads l JOIN best b ON l.phone = b.phone JOIN latest x ON l.phone = x.phone
