"""Queries for the individual gap-filling steps."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.clock import to_calendar_date
from wattloom.operators.duplicates import flag_duplicates
from wattloom.operators.fills import fill_unique
from wattloom.operators.grouped import apply_to_group_batches, apply_to_groups
from wattloom.plans import merge, repair
from wattloom.queries.short_fills import fill_short_runs, fill_short_runs_in_batches
from wattloom.schema import (
    FILLED_ATTRIBUTE_COLUMNS,
    READING_COLUMNS,
    READING_KEY,
    SERIES_KEY,
    build_schema,
)
from wattloom.sources.deliveries import BUILDING_LAYOUT, get_valid_rows, validate_lines
from wattloom.sources.inputs import Inputs
from wattloom.sources.workspace import materialize


def left_join_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Join weather with building metadata to get each building's expected reporting hours."""
    return merge.building_weather(*Inputs(spark, folder).tables("weather", "buildings"))


def merge_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Outer join readings, weather and building metadata, keeping unmatched rows."""
    return merge.merge_datasets(*Inputs(spark, folder).training)


def meter_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct meters that each building has reported."""
    return repair.meter_sets(Inputs(spark, folder)["readings"])


def expand_missing_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Build placeholder rows for hours in which a building has weather but no readings."""
    return repair.build_placeholder_rows(*Inputs(spark, folder).training)


def forward_fill_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill null readings and record the source of each value."""
    return repair.forward_fill_readings(Inputs(spark, folder)["readings"])


def backward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Backward-fill null weather observations within each site."""
    return repair.backward_fill_weather(Inputs(spark, folder)["weather"])


def fill_series_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill, then backward-fill the weather at every reading timestamp of each series."""
    return repair.fill_series_weather(*Inputs(spark, folder).training)


def fill_unique_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null attributes from the same building's other source records, where they agree."""
    validated_df = validate_lines(
        Inputs(spark, folder)["building_lines"], BUILDING_LAYOUT
    )
    buildings_df = get_valid_rows(materialize(validated_df, "judged-lines"))
    return fill_unique(buildings_df, ["building_id"], FILLED_ATTRIBUTE_COLUMNS)


def flag_duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each reading as its key's first occurrence, an exact duplicate or a conflict."""
    flagged_df = flag_duplicates(Inputs(spark, folder)["readings"], READING_KEY)
    return flagged_df.withColumn("occurrence", flagged_df["occurrence"].cast("int"))


def grouped_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a custom function per series and day to forward-fill up to three consecutive nulls."""
    inputs = Inputs(spark, folder)
    sites_df = inputs["buildings"].select("building_id", "site_id")
    df = inputs["readings"].distinct().join(sites_df, "building_id", "left")
    # On a small pandas DataFrame, overwriting a column is several times faster than adding one.
    return apply_to_groups(
        df.selectExpr("*", "false as filled").withColumn(
            "reading_date", to_calendar_date("ts")
        ),
        ["site_id", *SERIES_KEY, "reading_date"],
        fill_short_runs,
        build_schema("site_id", *READING_COLUMNS)
        .add("filled", "boolean")
        .add("reading_date", "date"),
        limit=3,
    ).drop("reading_date")


def grouped_apply_in_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill up to three consecutive nulls per series and billing month, batch by batch."""
    readings_df = Inputs(spark, folder)["readings"].distinct()
    return apply_to_group_batches(
        readings_df.selectExpr("*", "trunc(date(ts), 'month') as billing_month"),
        [*SERIES_KEY, "billing_month"],
        ["ts", "meter_reading"],
        fill_short_runs_in_batches,
        build_schema(*READING_COLUMNS)
        .add("billing_month", "date")
        .add("filled", "boolean"),
        limit=3,
    )
