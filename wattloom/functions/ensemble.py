"""Row-wise summary statistics over an array of ensemble predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.sql import quote_identifier

# Quantiles reported for an ensemble. With five members they equal the min, median and max.
SUMMARY_QUANTILES = {"preds_min": 0.05, "preds_median": 0.5, "preds_max": 0.95}
SUMMARY_COLUMNS = (*SUMMARY_QUANTILES, "preds_mean")

# Cunnane's plotting position, which is close to unbiased for samples as small as an ensemble.
PLOTTING_POSITION_OFFSET = 0.4


def ensemble_quantile(sorted_column: str, probability: float) -> Column:
    """Return a quantile of each array, or null if empty. Arrays must be ascending and null-free."""
    members = quote_identifier(sorted_column)
    offset = PLOTTING_POSITION_OFFSET + (1 - 2 * PLOTTING_POSITION_OFFSET) * probability
    rank = f"size({members}) * {float(probability)}D + {offset}D"
    index = f"(greatest(least({rank}, size({members})), 1) - 1)"
    lower, upper = (
        f"get({members}, int({round_func}({index})))"
        for round_func in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({index} - floor({index})) * ({upper} - {lower})")


def ensemble_mean(column: str) -> Column:
    """Return the mean of each array, or null if empty. Arrays must be null-free."""
    members = quote_identifier(column)
    return F.expr(
        f"try_divide(aggregate({members}, 0D, (a, b) -> a + b), size({members}))"
    )


def ensemble_summary(sorted_column: str) -> dict[str, Column]:
    """Return the four summary columns of a sorted ensemble, for use with `withColumns`."""
    quantiles = {
        name: ensemble_quantile(sorted_column, p)
        for name, p in SUMMARY_QUANTILES.items()
    }
    return {**quantiles, "preds_mean": ensemble_mean(sorted_column)}
