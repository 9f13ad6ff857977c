"""Reference SQL for the queries, as DuckDB text over the input tables.

Each file ``thermocost/plans/sql/<query>.sql`` states what a query returns in
plain SQL, with the input tables registered as views under their own names.
The tests run it in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    folder = resources.files("thermocost.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


def sql(name: str) -> str:
    return (resources.files("thermocost.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
