"""One-hot encoding into named columns, for tables exported from Spark or used by other tools."""

from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from wattloom.functions.categories import to_category_level
from wattloom.operators.frames import collect_bounded

# Each encoded row has one entry per level. Higher cardinality suggests a column holds IDs.
MAX_INDICATORS = 100_000

Levels = Mapping[str, Sequence[str]]


class Indicator(NamedTuple):
    """A 0/1 column called `name` that indicates whether `column` equals `level`."""

    column: str
    level: str
    name: str

    def flag(self) -> Column:
        """Return the 0/1 column expression for this indicator."""
        return (
            (to_category_level(self.column) == self.level).cast("int").alias(self.name)
        )


def fit_levels(df: DataFrame, columns: Sequence[str]) -> Levels:
    """Collect each column's distinct levels in one pass, sorted by code point."""
    string_cols = [to_category_level(name).alias(name) for name in columns]
    distinct_levels = df.unpivot([], string_cols, "column", "level").distinct()
    levels = {name: [] for name in columns}
    for column, level in sorted(
        collect_bounded(distinct_levels, MAX_INDICATORS, "indicators")
    ):
        levels[column].append(level)
    return levels


def build_indicators(levels: Levels) -> list[Indicator]:
    """Build one indicator per level, in order, each named COLUMN_LEVEL.

    Column names are case-insensitive in Spark and most file formats, so when names differ only by
    case, the later ones get the suffixes _2, _3 and so on.
    """
    pairs = [(column, level) for column in levels for level in levels[column]]
    reserved_names = {f"{column}_{level}".casefold() for column, level in pairs}
    indicators, used_names = [], set()
    for column, level in pairs:
        name = base_name = f"{column}_{level}"
        suffixes = count(2)
        while name.casefold() in used_names or (
            name != base_name and name.casefold() in reserved_names
        ):
            name = f"{base_name}_{next(suffixes)}"
        used_names.add(name.casefold())
        indicators.append(Indicator(column, level, name))
    return indicators


def with_indicator_columns(df: DataFrame, levels: Levels) -> DataFrame:
    """Add a 0/1 column for each fitted level, regardless of which levels appear in `df`."""
    return df.select("*", *(indicator.flag() for indicator in build_indicators(levels)))
