"""Exact, linearly interpolated quantiles for groups of any size.

Quantile p lies at the zero-based position p * (n - 1) of a group's n sorted values. The input is a
histogram: a non-null `value` and its `frequency`.

Spark's `percentile` holds a group's distinct values in the memory of one task, so it is used only
on histograms known to be small. Larger histograms are ranked in slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.operators.frames import summarize
from wattloom.operators.ordering import GroupOrder, min_slice_rows
from wattloom.operators.ranking import with_positions
from wattloom.sources.workspace import materialize


def exact_quantiles(
    histogram: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a column per quantile. Scans the histogram multiple times."""
    ranked_df = with_positions(
        histogram, GroupOrder.balanced(histogram, keys, ["value"]), "frequency"
    )
    return summarize(
        ranked_df,
        keys,
        **{name: _interpolate_quantile(p) for name, p in quantiles.items()},
    )


def overall_quantiles(
    histogram: DataFrame, quantiles: Mapping[str, float]
) -> dict[str, float | None]:
    """Return the named quantiles of an ungrouped histogram. Values are None if it is empty."""
    max_rows = min_slice_rows(histogram.sparkSession)
    percentile_exprs = {
        name: f"percentile(value, {p}, frequency)" for name, p in quantiles.items()
    }
    # Check the size and compute quantiles in one job. Discard them if the limit truncated the input.
    [result] = summarize(
        histogram.limit(max_rows + 1), (), _length="count(*)", **percentile_exprs
    ).collect()
    if result["_length"] > max_rows:
        [result] = exact_quantiles(
            materialize(histogram, "histogram"), (), quantiles
        ).collect()
    return {name: result[name] for name in quantiles}


def _interpolate_quantile(probability: float) -> Column:
    position = f"((group_size - 1) * {float(probability)}D)"
    lower, upper = (
        f"max(if({round_fn}({position}) - position between 0 and frequency - 1, double(value), null))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(
        f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
    )
