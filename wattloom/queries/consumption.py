"""Consumption analysis and forecasts that do not use tree-based models."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.jobs.forecast import export_forecast
from wattloom.models import poisson_factors
from wattloom.plans import baselines, consumption
from wattloom.plans.features import with_calendar
from wattloom.plans.model_inputs import train_rows
from wattloom.plans.repair import Timeline
from wattloom.schema import READING_COLUMNS
from wattloom.sources.inputs import Inputs
from wattloom.sources.workspace import materialize, scratch_path


def baseline_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each request from historical averages and export the result as CSV."""
    inputs = Inputs(spark, folder)
    forecast = baselines.baseline_forecast(inputs["readings"], inputs["requests"])
    forecast = materialize(forecast, "baseline")
    export_forecast(forecast, scratch_path(spark, "baseline-export"))
    return forecast


def baseline_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest per-series averages on the same validation folds as the trained models."""
    repaired = Timeline.of(*Inputs(spark, folder).training).repaired()
    train = materialize(train_rows(repaired).select(*READING_COLUMNS), "train-rows")
    return baselines.baseline_backtest(train)


def worst_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 series per meter whose holdout readings deviate most from their history."""
    return baselines.worst_series(Inputs(spark, folder)["readings"])


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly load profile for each building type and meter."""
    inputs = Inputs(spark, folder)
    return consumption.hourly_load_profile(inputs["readings"], inputs["buildings"])


def temperature_response(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of each series to air temperature."""
    return consumption.temperature_response(*Inputs(spark, folder).training)


def input_label_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each numeric model input with the log-transformed label, per meter."""
    repaired = Timeline.of(*Inputs(spark, folder).training).repaired()
    return consumption.input_label_correlation(with_calendar(repaired))


def poisson_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a per-meter Poisson regression on site, use and hour, reported with observed means."""
    inputs = Inputs(spark, folder)
    return poisson_factors.poisson_regression(inputs["readings"], inputs["buildings"])
