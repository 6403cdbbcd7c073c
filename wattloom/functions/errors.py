"""Prediction error metrics. The log1p scale weights small and large consumers equally."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_residual(prediction: Column | str, actual: Column | str) -> Column:
    """Return ln(1 + prediction) - ln(1 + actual), or null if either is null or at most -1."""
    return F.log1p(prediction) - F.log1p(actual)


def root_mean_square(value: Column) -> Column:
    """Aggregate to the root mean square of the non-null values."""
    return F.sqrt(F.avg(value * value))


def rmsle(prediction: Column | str, actual: Column | str) -> Column:
    """Aggregate to the root mean squared logarithmic error, ignoring null residuals."""
    return root_mean_square(log_residual(prediction, actual))


def poisson_deviance(prediction: str, actual: str) -> Column:
    """Aggregate to the mean Poisson deviance, 2 (y ln(y / p) - y + p), of non-negative pairs.

    The deviance is 2 p where y is 0, and infinite where y > 0 and p = 0. Unlike the logarithmic
    error, it is minimized by predicting the mean.
    """
    p, y = F.col(prediction), F.col(actual)
    log_term = (
        F.when(y == 0, 0.0)
        .when(p == 0, float("inf"))
        .otherwise(y * (F.ln(y) - F.ln(p)))
    )
    return 2 * F.avg(log_term - y + p)


def constant_prediction_mse(
    prediction: Column, mean: Column, variance: Column
) -> Column:
    """Return the MSE of a constant prediction, given the target's mean and population variance.

    Using these two aggregates avoids a second pass over the rows.
    """
    return variance + F.pow(mean - prediction, 2)
