-- Expected result of time_to_sale, in DuckDB SQL over the raw tables.
WITH fs AS (
    SELECT phone, min(sale_ts) AS sale_ts FROM m WHERE via = 'phone' GROUP BY phone),
fcall AS (
    SELECT phone, min(call_ts) AS first_call_ts FROM calls GROUP BY phone)
SELECT fs.phone, fcall.first_call_ts, fs.sale_ts,
    CAST(date_diff('day', CAST(fcall.first_call_ts AS DATE), CAST(fs.sale_ts AS DATE)) AS INTEGER) AS days
FROM fs JOIN fcall ON fs.phone = fcall.phone
