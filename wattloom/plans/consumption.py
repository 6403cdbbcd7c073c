"""Analysis of consumption by hour, temperature and other model features."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.categories import to_category_level
from wattloom.functions.statistics import correlation, slope
from wattloom.operators.frames import summarize
from wattloom.plans.merge import with_context
from wattloom.plans.model_inputs import (
    DEFAULT_CUTOFF,
    NUMERIC_INPUTS,
    train_rows,
    filter_usable,
)
from wattloom.schema import SERIES_KEY


def hourly_load_profile(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute the mean reading per primary use, meter and hour, weighting buildings equally."""
    hourly_means = summarize(
        filter_usable(readings).distinct(),
        [*SERIES_KEY, F.hour("ts").alias("hour")],
        average="avg(meter_reading)",
    )
    return summarize(
        hourly_means.join(buildings, "building_id"),
        [to_category_level("primary_use").alias("primary_use"), "meter", "hour"],
        building_count="count(*)",
        mean_reading="avg(average)",
        mean_per_square_foot="avg(if(square_feet > 0, average / square_feet, null))",
    )


def temperature_response(
    readings: DataFrame, weather: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of ln(1 + reading) on measured air temperature per series."""
    enriched_df = with_context(filter_usable(readings).distinct(), weather, buildings)
    pairs_df = enriched_df.selectExpr(
        *SERIES_KEY, "air_temperature as x", "log1p(meter_reading) as y"
    )
    slope_expr = slope("x", "y")
    return summarize(
        pairs_df.filter("x is not null"),
        SERIES_KEY,
        pair_count="count(*)",
        slope=slope_expr,
        intercept=F.avg("y") - slope_expr * F.avg("x"),
        correlation=correlation("x", "y"),
    )


def input_label_correlation(
    features: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Correlate each numeric feature with ln(1 + reading) per meter on the training set."""
    labelled_df = train_rows(features, cutoff).withColumn(
        "label", F.log1p("meter_reading")
    )
    pairs_df = labelled_df.unpivot(
        ["meter", "label"], list(NUMERIC_INPUTS), "input_name", "x"
    )
    return summarize(
        pairs_df.withColumn("y", F.expr("if(x is null, null, label)")),
        ["meter", "input_name"],
        pair_count="count(x)",
        correlation=correlation("x", "y"),
    )
