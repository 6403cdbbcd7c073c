"""Data quality checks and profiling for the inputs and the merged table."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import profile
from wattloom.operators.frames import union_labelled
from wattloom.plans import input_checks, sizes
from wattloom.plans.merge import merge_datasets
from wattloom.plans.repair import Timeline
from wattloom.schema import FORECAST_INPUTS, WEATHER_MEASURES
from wattloom.sources.inputs import Inputs


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Count key violations, unknown ids and invalid labels in the five inputs."""
    return input_checks.input_violations(
        *Inputs(spark, folder).tables(*FORECAST_INPUTS)
    )


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the shape, types, nulls and distinct values of the five inputs as stored."""
    paths = Inputs(spark, folder).paths
    profiles = {
        n: profile.column_profile(spark.read.parquet(paths[n])) for n in FORECAST_INPUTS
    }
    return union_labelled(profiles, "table_name")


def describe_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics per meter for the label, floor area and weather."""
    df = merge_datasets(*Inputs(spark, folder).training).filter("meter is not null")
    return profile.describe(
        df, ["meter_reading", "square_feet", *WEATHER_MEASURES], ["meter"]
    )


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and buildings for each value of the merged table's categorical columns."""
    merged_df = merge_datasets(*Inputs(spark, folder).training)
    columns = ["meter", "site_id", "primary_use", "year_built", "floor_count"]
    frequencies_df = profile.value_frequencies(merged_df, columns, owner="building_id")
    return frequencies_df.withColumnRenamed("owner_count", "building_count")


def series_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five earliest readings of each series."""
    return input_checks.series_preview(Inputs(spark, folder)["readings"])


def approx_size_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the training table's size limits using approximate quartiles."""
    return sizes.approx_size_limits(
        Timeline.of(*Inputs(spark, folder).training).with_attributes()
    )


def approx_reading_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate reading quantiles for each site and meter."""
    inputs = Inputs(spark, folder)
    return input_checks.approx_reading_quantiles(
        inputs["readings"], inputs["buildings"]
    )


def approx_daily_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of buildings, timestamps and values per meter type and day."""
    return input_checks.approx_daily_distincts(Inputs(spark, folder)["readings"])
