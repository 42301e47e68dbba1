-- Expected result of sold_mobiles, in DuckDB SQL over the raw tables.
SELECT mobile FROM sm
