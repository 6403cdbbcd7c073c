"""Helpers for building SQL expression strings.

A SQL string takes one Py4J call, whereas each `Column` method takes several. This saves seconds
on plans with hundreds of expressions.
"""


def quote_identifier(column: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
