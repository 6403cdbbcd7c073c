"""Reference implementations of the queries in plain DuckDB SQL.

The statements use full joins and whole-series windows where the Spark plans avoid them, so each is
an independent check of its query. They read views named after the input tables.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statement(name: str) -> str:
    """Load NAME.sql, recursively inlining each {{other}} statement as a subquery."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements, including shared subqueries."""
    names = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in names if name.endswith(".sql")}
