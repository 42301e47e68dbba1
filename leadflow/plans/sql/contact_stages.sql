-- Expected result of contact_stages, in DuckDB SQL over the raw tables.
SELECT l.phone,
    CASE WHEN b.phone IS NULL THEN 'not_called' WHEN coalesce(b.effective, 0) = 1 THEN 'effective'
         WHEN coalesce(b.contacted, 0) = 1 THEN 'contacted_not_effective'
         WHEN coalesce(b.managed, 0) = 1 THEN 'managed_not_contacted' ELSE 'not_managed' END AS stage
FROM leads l LEFT JOIN best b ON l.phone = b.phone
