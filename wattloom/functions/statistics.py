"""Bivariate aggregates. Both input columns must have their nulls in the same rows.

Each returns null instead of raising if either column is constant. Spark's `corr` divides by zero
on a constant column, which fails the whole query under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.sql import quote_identifier


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of `x` and `y`."""
    x, y = quote_identifier(x), quote_identifier(y)
    return _scaled_covariance(x, y, f"sqrt(var_pop({x}) * var_pop({y}))")


def slope(x: str, y: str) -> Column:
    """Return the least-squares slope of `y` on `x`."""
    x, y = quote_identifier(x), quote_identifier(y)
    return _scaled_covariance(x, y, f"var_pop({x})")


def _scaled_covariance(x: str, y: str, denominator: str) -> Column:
    both_vary = f"min({x}) < max({x}) and min({y}) < max({y})"
    return F.expr(
        f"if({both_vary}, try_divide(covar_pop({x}, {y}), {denominator}), null)"
    )
