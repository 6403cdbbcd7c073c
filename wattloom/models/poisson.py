"""A meter's log-linear model under the Poisson objective.

Trees on ln(1 + reading) predict a typical value, which lies below the mean, so their forecasts sum
to too little. This model predicts the mean itself: over its training rows, its predictions add up
to the consumption that was measured. Use it where totals matter, as in purchasing.

The prediction is a baseline times exp(sum of effects), with one effect per input.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattloom.concurrency import run_concurrently
from wattloom.functions.categories import to_category_level
from wattloom.functions.literals import nested_literal
from wattloom.functions.sql import quote_identifier
from wattloom.models.inputs import InputSpec
from wattloom.models.newton import DesignMatrix, fit_poisson_coefficients
from wattloom.models.settings import PoissonSettings
from wattloom.models.training_set import TrainingSet
from wattloom.operators.frames import summarize
from wattloom.plans.encoding import CATEGORY_COLUMNS
from wattloom.plans.sizes import with_size_class

# Each step solves one normal equation of this size on the driver.
MAX_TERMS = 4096

# Keeps every prediction finite and above zero.
_MAX_EFFECT = 300.0

_SHRINK_FACTORS = (1.0, 0.5, 0.25, 0.1, 0.01, 0.0)


class InputStats(NamedTuple):
    """The extremes and the mean of a numeric input in the training rows."""

    low: float
    mean: float
    high: float

    def scaled(self, column: str) -> str:
        """SQL: the distance from the mean in widths of the range; 0 for a null.

        Values beyond the range count as its ends, since an exponential must not be extrapolated.
        """
        held = (
            f"least(greatest(nvl({column}, {self.mean}D), {self.low}D), {self.high}D)"
        )
        return f"({held} - {self.mean}D) / {self.high - self.low}D"


@dataclass(frozen=True)
class PoissonModel:
    """The effects of each numeric input's value, of its being `missing`, and of each level.

    An input that never varied in training has no effect, and neither has an unseen level.
    """

    inputs: InputSpec
    fitted_rows: int
    baseline: float
    ranges: Mapping[str, InputStats]
    slopes: Mapping[str, float]
    missing: Mapping[str, float]
    levels: Mapping[str, Mapping[str, float]]
    converged: bool = True

    @classmethod
    def described_by(cls, description: Mapping, inputs: InputSpec) -> Self:
        """The model whose `description` this is."""
        ranges = {
            name: InputStats(*ends) for name, ends in description["ranges"].items()
        }
        return cls(inputs, **{**description, "ranges": ranges})

    def description(self) -> dict:
        """Everything but the inputs, in a form that JSON can hold."""
        return {name: value for name, value in vars(self).items() if name != "inputs"}

    def predict(self, features: DataFrame, member: str | None = None) -> DataFrame:
        """Add `preds`, which holds the one prediction: finite and never negative.

        Floor areas are classed by the model's own limits. The model is a plain expression.
        """
        return PoissonEnsemble([self]).predict(features, member)

    def effect(self) -> Column:
        """The sum of a row's effects."""
        terms = (
            f"{value}D * {term}"
            for term, value in zip(self._numbers(), self.coefficients)
        )
        total = F.expr(" + ".join(["0D", *terms]))
        for column, effects in self.levels.items():
            values = nested_literal([0.0, *effects.values()], "array<double>")
            total += values[self._position(column)]
        return total

    def design(self, examples: DataFrame) -> DesignMatrix:
        """The examples' terms, ordered as the `coefficients`, and their labels over the baseline.

        Levels travel as numbers and never become indicators.
        """
        ranges = {name: tuple(self.ranges[name]) for name in self.slopes}
        missing, levels = self.missing, self.levels

        def numbers(batch: pa.RecordBatch) -> list[np.ndarray]:
            values = [
                (batch[name].fill_null(mean).to_numpy() - mean) / (high - low)
                for name, (low, mean, high) in ranges.items()
            ]
            return values + [np.asarray(batch[name].is_null()) for name in missing]

        rows = examples.select(
            F.expr("double(weight) as weight"),
            F.expr(f"total / weight / {self.baseline}D as label"),
            *(F.expr(f"double({name}) as {name}") for name in {**ranges, **missing}),
            *(self._position(name).alias(name) for name in levels),
        )
        level_counts = {name: len(effects) for name, effects in levels.items()}
        return DesignMatrix(rows, numbers, level_counts, len(self.coefficients))

    @property
    def coefficients(self) -> list[float]:
        """All effects: the slopes, then those of nulls, then those of levels."""
        kinds = self.slopes, self.missing, *self.levels.values()
        return [value for effects in kinds for value in effects.values()]

    def with_coefficients(self, coefficients: Sequence[float]) -> Self:
        """The model with other values for its `coefficients`."""
        values = map(float, coefficients)
        slopes = dict(zip(self.slopes, values))
        missing = dict(zip(self.missing, values))
        levels = {
            column: dict(zip(names, values)) for column, names in self.levels.items()
        }
        return replace(self, slopes=slopes, missing=missing, levels=levels)

    def _position(self, column: str) -> Column:
        """The number of a row's level from 1, or 0 if it was not seen in training."""
        names = nested_literal(list(self.levels[column]), "array<string>")
        return F.array_position(names, to_category_level(column)).cast("int")

    def _numbers(self) -> list[str]:
        values = [self.ranges[name].scaled(name) for name in self.slopes]
        return values + [f"double({name} is null)" for name in self.missing]


@dataclass(frozen=True)
class PoissonEnsemble:
    """Poisson models of one meter that share their inputs, such as those of its folds."""

    members: Sequence[PoissonModel]

    @property
    def inputs(self) -> InputSpec:
        """The inputs of all members."""
        return self.members[0].inputs

    @property
    def fitted_rows(self) -> int:
        """The number of rows that the first member was fitted on."""
        return self.members[0].fitted_rows

    def predict(self, features: DataFrame, member: str | None = None) -> DataFrame:
        """Add `preds`, each member's prediction: finite and never negative.

        If the column `member` tells which one member a row needs, the others are left null.
        """
        kept = map(quote_identifier, features.columns)
        if "square_feet" in features.columns:
            features = with_size_class(features, self.inputs.size_limits)
        preds = [
            model.baseline * _clipped_exp(model.effect()) for model in self.members
        ]
        if member:
            preds = [
                F.when(F.col(quote_identifier(member)) == n, pred)
                for n, pred in enumerate(preds)
            ]
        return features.select(*kept, F.array(*preds).alias("preds"))


def fit_poisson(
    training: TrainingSet, meter: int, last_block: int, settings: PoissonSettings
) -> PoissonModel:
    """Fit a meter's blocks 0 to `last_block`, which must have rows, by distributed Newton steps.

    Rows with null inputs are kept. If all readings are zero, so is every prediction. A fit that
    does not converge is marked so; it still keeps the total and is no worse than a constant.
    """
    examples = training.examples_through(meter, last_block)
    examples = examples.coalesce(training.partition_count(meter, last_block))
    model = _constant_model(examples, training.specs[meter])
    if not model.baseline or not model.coefficients:
        return model
    if len(model.coefficients) > MAX_TERMS:
        raise ValueError(
            f"meter {meter} has more than {MAX_TERMS} inputs for a Poisson model"
        )
    effects, converged = fit_poisson_coefficients(model.design(examples), settings)
    return _calibrate_baseline(
        replace(model.with_coefficients(effects), converged=converged), examples
    )


def example_deviance(prediction: str) -> str:
    """SQL aggregate over examples: the mean Poisson deviance of the rows that they stand for.

    For a reading y and a prediction p, that is 2 (y ln(y / p) - y + p), or 2 p where y is 0. It is
    null where p is 0 throughout.
    """
    excess = f"total_log - total * ln({prediction}) - total + weight * {prediction}"
    return f"2 * sum({excess}) / sum(weight)"


def _constant_model(examples: DataFrame, inputs: InputSpec) -> PoissonModel:
    """The model that predicts the mean, with an effect of 0 for everything that varies."""
    numeric = {
        name: f"""struct(
            double(min({name})) as low,
            sum(weight * double({name})) / sum(weight) filter (where {name} is not null) as mean,
            double(max({name})) as high,
            count({name}) not in (0, count(*)) as has_gaps)"""
        for name in inputs.numeric
    }
    levels = {
        name: F.sort_array(F.collect_set(to_category_level(name)))
        for name in CATEGORY_COLUMNS
    }
    totals = {"rows": "sum(weight)", "consumption": "sum(total)"}
    # Beside a set, all other aggregates would be interpreted rather than compiled.
    [seen], [found] = run_concurrently(
        examples.sparkSession,
        summarize(examples, (), **totals, **numeric).collect,
        summarize(examples.select(*CATEGORY_COLUMNS).distinct(), (), **levels).collect,
    )

    def varies(extent: Row) -> bool:
        return extent.low is not None and extent.low < extent.high

    ranges = {
        name: InputStats(*seen[name][:3]) for name in numeric if varies(seen[name])
    }
    return PoissonModel(
        inputs,
        fitted_rows=seen.rows,
        baseline=seen.consumption / seen.rows,
        ranges=ranges,
        slopes=dict.fromkeys(ranges, 0.0),
        missing={name: 0.0 for name in numeric if seen[name].has_gaps},
        levels={
            name: dict.fromkeys(found[name], 0.0)
            for name in levels
            if len(found[name]) > 1
        },
    )


def _calibrate_baseline(model: PoissonModel, examples: DataFrame) -> PoissonModel:
    """Set the baseline so that the total is kept exactly.

    No step is ever shortened, and extreme readings can throw one off. So the same pass tries the
    effects at several strengths, down to none, and the likeliest is taken.
    """
    effect = F.col("effect")
    trials = (_clipped_exp(share * effect) for share in _SHRINK_FACTORS)
    sums = (
        F.struct(F.sum(F.col("weight") * f), F.sum(F.col("total") * F.ln(f)))
        for f in trials
    )
    [results] = examples.withColumn("effect", model.effect()).agg(*sums).collect()
    total = model.baseline * model.fitted_rows
    best = np.argmax([gain - total * math.log(mass) for mass, gain in results])
    shrunk = model.with_coefficients(
        np.multiply(model.coefficients, _SHRINK_FACTORS[best])
    )
    return replace(shrunk, baseline=total / results[int(best)][0])


def _clipped_exp(effect: Column) -> Column:
    return F.exp(F.least(F.greatest(effect, F.lit(-_MAX_EFFECT)), F.lit(_MAX_EFFECT)))
