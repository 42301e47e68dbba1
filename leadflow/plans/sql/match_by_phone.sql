-- Expected result of match_by_phone, in DuckDB SQL over the raw tables.
SELECT phone, plan, internet, voice, tv, sale_ts FROM m WHERE via = 'phone'
