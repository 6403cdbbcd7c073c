"""Ordering and encoding of the input features for one meter's model."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.categories import to_category_level, one_hot_encode
from wattloom.functions.literals import nested_literal
from wattloom.operators.indicators import Levels
from wattloom.plans.encoding import CATEGORY_COLUMNS
from wattloom.plans.model_inputs import NUMERIC_INPUTS
from wattloom.plans.sizes import SizeLimits

# MLlib trees don't support nulls. A sentinel below every real value lets one split isolate them.
MISSING_INPUT = -1e12


@dataclass(frozen=True)
class InputSpec:
    """Metadata needed to encode a feature row the same way as the model's training data."""

    levels: Levels
    size_limits: SizeLimits
    numeric: Sequence[str] = NUMERIC_INPUTS

    @property
    def names(self) -> list[str]:
        """Feature names: numeric inputs followed by one-hot indicators."""
        indicators = (
            f"{c}_{level}" for c in CATEGORY_COLUMNS for level in self.levels[c]
        )
        return [*self.numeric, *indicators]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add a `features` vector column with the inputs in `names` order."""
        numeric_exprs = [f"nvl({name}, {MISSING_INPUT}D)" for name in self.numeric]
        levels = {column: self.levels[column] for column in CATEGORY_COLUMNS}
        return df.withColumn("features", input_vector(numeric_exprs, levels))

    @property
    def level_counts(self) -> list[int]:
        """The number of one-hot indicators for each categorical column."""
        return [len(self.levels[column]) for column in CATEGORY_COLUMNS]

    def compact_columns(self) -> list[Column]:
        """Return the numeric inputs, then each category's 1-based level index (0 if unseen)."""
        columns = [
            F.expr(f"nvl({name}, {MISSING_INPUT}D) as {name}") for name in self.numeric
        ]
        for name in CATEGORY_COLUMNS:
            levels = nested_literal(list(self.levels[name]), "array<string>")
            columns.append(
                F.array_position(levels, to_category_level(name)).alias(name)
            )
        return columns


def expanded_inputs(
    compact_batch: Sequence[pa.Array] | np.ndarray, level_counts: Sequence[int]
) -> list[np.ndarray]:
    """Expand a batch of `compact_columns` into one array per feature, in `names` order."""
    columns = list(map(np.asarray, compact_batch))
    inputs = columns[: -len(level_counts)]
    for level_indices, n_levels in zip(columns[-len(level_counts) :], level_counts):
        inputs.extend(level_indices == np.arange(1, n_levels + 1)[:, None])
    return inputs


def input_vector(numeric_exprs: Sequence[str], levels: Levels) -> Column:
    """Assemble a feature vector from numeric SQL expressions, then one-hot encoded categories.

    Array functions are several times faster here than MLlib's encoder and assembler.
    """
    indicators = (
        one_hot_encode(
            to_category_level(column),
            nested_literal(list(names), "array<string>"),
            len(names),
        )
        for column, names in levels.items()
    )
    features = F.concat(F.expr(f"array({', '.join(numeric_exprs)})"), *indicators)
    return array_to_vector(features.cast("array<double>"))
