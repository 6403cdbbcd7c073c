"""Helpers for sanitizing input columns and avoiding column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(column: Column | str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    values = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(values.cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
