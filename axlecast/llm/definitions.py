"""Reference implementations of selected corpus queries in DuckDB SQL, written for clarity rather than scale."""

from __future__ import annotations

from importlib.resources import files


def load_query_sql(name: str) -> str:
    """Load the query in ``sql/<name>.sql``. The query references its input tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
