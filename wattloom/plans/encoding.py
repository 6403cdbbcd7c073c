"""One-hot encoding with per-meter category levels, fitted once and reused for scoring."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.categories import to_category_level, one_hot_encode
from wattloom.functions.literals import nested_literal
from wattloom.operators.frames import collect_bounded, summarize
from wattloom.operators.indicators import MAX_INDICATORS, Levels

CATEGORY_COLUMNS = ("site_id", "primary_use", "square_feet_profile")


def level_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows per `meter`, `source_column` and `level`, and add the `indicator` name.

    If given, `weight` names a column of frequency weights.
    """
    counts_df = summarize(df, ["meter", *CATEGORY_COLUMNS], rows=f"sum({weight or 1})")
    level_columns = [to_category_level(name).alias(name) for name in CATEGORY_COLUMNS]
    return summarize(
        counts_df.unpivot(["meter", "rows"], level_columns, "source_column", "level"),
        ["meter", "source_column", "level"],
        indicator="concat(source_column, '_', level)",
        row_count="sum(rows)",
    )


def numbered_levels(counts_df: DataFrame) -> DataFrame:
    """Add each indicator's one-based `position` in its meter's encoding to the level counts."""
    column_order = F.array_position(
        F.lit(list(CATEGORY_COLUMNS)), F.col("source_column")
    )
    meter_window = Window.partitionBy("meter").orderBy(column_order, "level")
    position = F.row_number().over(meter_window).alias("position")
    return counts_df.select(
        "meter", "source_column", "level", "indicator", position, "row_count"
    )


@dataclass(frozen=True)
class Encoding:
    """Fitted levels of each categorical column per meter, sorted by code point."""

    levels: Mapping[int, Levels]

    @classmethod
    def from_counts(cls, counts_df: DataFrame) -> "Encoding":
        """Build an encoding from the levels in a `level_counts` DataFrame."""
        levels_df = counts_df.select("meter", "source_column", "level")
        levels: dict[int, dict[str, list[str]]] = {}
        for meter, column, level in sorted(
            collect_bounded(levels_df, MAX_INDICATORS, "indicators")
        ):
            levels.setdefault(meter, {name: [] for name in CATEGORY_COLUMNS})[
                column
            ].append(level)
        return cls(levels)

    def indicators(self) -> Column:
        """One-hot encode each row using its meter's levels. Unseen levels encode as all zeros."""
        max_levels = max(
            (
                len(v)
                for meter_levels in self.levels.values()
                for v in meter_levels.values()
            ),
            default=0,
        )
        return F.concat(
            *(
                one_hot_encode(to_category_level(c), self._fitted(c), max_levels)
                for c in CATEGORY_COLUMNS
            )
        )

    def unseen_columns(self) -> Column:
        """Return the names of the columns in which a row has a level not seen during fitting."""
        unseen_exprs = (
            F.when(
                ~F.array_contains(self._fitted(column), to_category_level(column)),
                column,
            )
            for column in CATEGORY_COLUMNS
        )
        return F.array_compact(F.array(*unseen_exprs))

    def _fitted(self, column: str) -> Column:
        # array_position returns 0 for an unknown meter, so index 0 holds an empty list of levels.
        levels_by_position = [[], *(levels[column] for levels in self.levels.values())]
        meter_position = F.array_position(
            nested_literal(list(self.levels), "array<int>"), F.col("meter")
        )
        return nested_literal(levels_by_position, "array<array<string>>")[
            meter_position.cast("int")
        ]
