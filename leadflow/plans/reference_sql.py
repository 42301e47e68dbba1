"""Reference SQL (DuckDB dialect) stating the expected result of a query.

Each file in `sql/` is named after the query it checks and reads the raw tables
registered as views under their own names. The steps in `steps.sql` go in front of
each, so a query can read `leads` or `sold` without defining them; a step of its own
replaces the shared one of that name. Tests run the SQL with DuckDB over the same Parquet
files and compare the rows with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    folder = resources.files("leadflow.plans")
    steps, query = (folder.joinpath(*path).read_text(encoding="utf-8") for path in (("steps.sql",), ("sql", f"{name}.sql")))
    return f"{steps}SELECT * FROM (\n{query})"


def available() -> list[str]:
    folder = resources.files("leadflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
