"""Load the reference DuckDB SQL implementations of the queries from the ``sql`` directory.

The SQL favors clarity over scalability, and the tests compare the Spark results against it.
Each source is read as a table of the same name, and ``$name`` expands to another file's query.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql`` as a self-contained query, recursively inlining the queries it references."""
    template = Template(
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            dependency: f"(\n{load_sql_definition(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
