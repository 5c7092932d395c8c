"""DuckDB statements that state what some jobs return.

Each `<job>.sql` file beside the job modules holds one statement over the
tables registered as views under their own names. They are written as
self-joins and plain aggregates, so they share no logic with the Spark
plans, and the tests compare each job against its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every .sql file in this package."""
    out = {}
    for entry in resources.files("authwatch.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
