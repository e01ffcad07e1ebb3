"""Reference SQL for the queries, one file per query, in plain DuckDB-compatible SQL.

Each file states what a query returns over the stored tables (registered as
views under their table names, with the session time zone UTC).  The tests
compare the Spark result of a query with its reference SQL.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
