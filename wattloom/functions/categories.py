"""Encode categorical values as string levels and one-hot arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.sql import quote_identifier

MISSING_LEVEL = "nan"


def to_category_level(column: str) -> Column:
    """Cast a column to string, mapping nulls to a dedicated missing level."""
    return F.expr(f"coalesce(string({quote_identifier(column)}), '{MISSING_LEVEL}')")


def one_hot_encode(level: Column, levels: Column, max_levels: int) -> Column:
    """One-hot encode `level` against at most `max_levels` levels; unknown levels give all zeros.

    The result is sliced from a constant array with a single 1 in the middle, which is several
    times faster than building it element by element.
    """
    zeros = f"array_repeat(0, {max_levels})"
    start = max_levels + 2 - F.array_position(levels, level).cast("int")
    return F.slice(F.expr(f"concat({zeros}, array(1), {zeros})"), start, F.size(levels))
