-- Expected result of attribute_sales, in DuckDB SQL over the raw tables.
SELECT phone, plan, internet, voice, tv FROM sold
