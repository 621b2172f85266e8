"""Independent DuckDB reference queries over the input tables, for cross-checking each plan's result.

``sql/<plan>.sql`` defines a plan's expected result and may reference the CTEs in ``sql/shared`` by name.
A shared file whose name ends in ``_of`` is a template for any table: ``cleaned_of_title_feed`` is
``cleaned_of.sql`` with ``title_feed`` substituted for ``SOURCE``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

_SQL = resources.files(__package__) / "sql"


def duckdb_sql(plan: Callable) -> str | None:
    """Return the plan's self-contained reference query, or None if it has no SQL equivalent."""
    sql_file = _SQL / f"{plan.__name__}.sql"
    return (
        with_ctes(sql_file.read_text(encoding="utf-8")) if sql_file.is_file() else None
    )


def with_ctes(query: str) -> str:
    """Prepend the definitions of the shared CTEs that the query references."""
    definitions = [
        f"{name} AS (\n{cte_sql})" for name, cte_sql in _collect_ctes(query, {}).items()
    ]
    return (
        "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{query}\n)"
        if definitions
        else query
    )


def _collect_ctes(query: str, ctes: dict[str, str]) -> dict[str, str]:
    """Recursively add the shared CTEs that the query references to ``ctes``, in dependency order."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        template, _, table = name.partition("_of_")
        sql_file = _SQL / "shared" / (f"{template}_of.sql" if table else f"{name}.sql")
        if name not in ctes and sql_file.is_file():
            cte_sql = sql_file.read_text(encoding="utf-8").replace("SOURCE", table)
            _collect_ctes(cte_sql, ctes)
            ctes[name] = cte_sql
    return ctes
