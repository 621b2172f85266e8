"""Independent DuckDB reference queries for cross-checking corpus plans, stored in ``sql/<plan>.sql``."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_duckdb_sql(plan: Callable) -> str | None:
    """Return the plan's reference query, or None if it has no SQL equivalent."""
    sql_file = resources.files(__package__) / "sql" / f"{plan.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
