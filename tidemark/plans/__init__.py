"""Report plans: each function reads the raw extracts under a tables folder and returns a DataFrame.

Several plans ship a DuckDB statement beside them (``<plan>.sql``) that states
the same result in the most literal relational form - range joins and
correlated subqueries instead of windows and sweeps - as an independent
check of the Spark plan over the same tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The literal DuckDB statement for plan ``name``, or None when it has none."""
    for pkg in ("tidemark.plans", "tidemark.streaming"):
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    return None


def reference_sql_names() -> list[str]:
    names = []
    for pkg in ("tidemark.plans", "tidemark.streaming"):
        names += [p.name[:-4] for p in resources.files(pkg).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
