"""Independent reference implementations of the queries in DuckDB SQL over the input tables.

Tests compare each query's output with the result of the SQL file of the same name. Within a file,
``$name`` expands to the statement in ``name.sql`` or ``parts/name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$([a-z][a-z0-9_]*)")


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """Load the SQL for a query or shared fragment, recursively expanding its includes."""
    sql_dir = files(__name__) if name in names() else files(__name__) / "parts"
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", template)
