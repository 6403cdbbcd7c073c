"""Bucket buildings into size classes by floor area quartile."""

import math
from dataclasses import asdict, astuple, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.operators.frames import summarize
from wattloom.operators.quantiles import overall_quantiles

# One class per floor area quartile, in ascending order.
SIZE_CLASSES = ("small", "medium", "big", "huge")

_QUANTILES = {"min_area": 0.0, "q1": 0.25, "q2": 0.5, "q3": 0.75, "max_area": 1.0}


@dataclass(frozen=True)
class SizeLimits:
    """Minimum, quartiles and maximum of floor area; all None if there are no non-null areas."""

    min_area: float | None = None
    q1: float | None = None
    q2: float | None = None
    q3: float | None = None
    max_area: float | None = None

    @classmethod
    def fit(cls, df: DataFrame, weight_column: str | None = None) -> "SizeLimits":
        """Compute exact `square_feet` quantiles over rows, weighting buildings by row count.

        If given, `weight_column` holds each row's frequency weight.
        """
        areas = df.filter("square_feet is not null").withColumnRenamed(
            "square_feet", "value"
        )
        histogram = summarize(areas, ["value"], frequency=f"sum({weight_column or 1})")
        return cls(**overall_quantiles(histogram, _QUANTILES))

    def classify(self, include_max: bool = False) -> Column:
        """Return an expression that maps `square_feet` to its size class.

        Upper bounds are exclusive, so the maximum area maps to null unless `include_max` is set.
        """
        if self.max_area is None:
            return F.expr("string(null)")
        cases = [
            f"when square_feet >= {low}D and square_feet < {high}D then '{name}'"
            for name, (low, high) in zip(SIZE_CLASSES, pairwise(astuple(self)))
        ]
        if include_max:
            cases.append(
                f"when square_feet = {self.max_area}D then '{SIZE_CLASSES[-1]}'"
            )
        return F.expr(f"case {' '.join(cases)} end")


def with_size_class(df: DataFrame, limits: SizeLimits) -> DataFrame:
    """Add or replace `square_feet_profile`."""
    return df.withColumn("square_feet_profile", limits.classify())


def building_size_profiles(buildings: DataFrame, limits: SizeLimits) -> DataFrame:
    """Return each building's size class, with and without `include_max`, and the size limits."""
    return buildings.select(
        "building_id",
        "square_feet",
        limits.classify().alias("square_feet_profile"),
        limits.classify(include_max=True).alias("profile_with_max"),
        *(
            F.lit(limit).cast("double").alias(name)
            for name, limit in asdict(limits).items()
        ),
    )


def approx_size_limits(df: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the five size limits with a fixed-size quantile sketch, returning one row each.

    The minimum and maximum are exact.
    """
    accuracy = math.ceil(1 / rank_error)
    stats = summarize(
        df,
        (),
        low="min(square_feet)",
        q=f"percentile_approx(square_feet, array(0.25, 0.5, 0.75), {accuracy})",
        high="max(square_feet)",
        value_count="count(square_feet)",
    )
    return stats.selectExpr(
        "stack(5, 'min', low, 'q1', q[0], 'q2', q[1], 'q3', q[2], 'max', high)"
        " as (limit_name, square_feet)",
        "value_count",
    )
