"""Join readings or requests with building attributes and site weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.frames import summarize, union_all
from wattloom.operators.joins import salted_join, lookup
from wattloom.operators.ordering import GroupOrder, partition_count_for_rows
from wattloom.plans.silence import find_missing_hours
from wattloom.schema import (
    ATTRIBUTE_COLUMNS,
    CONTEXT_COLUMNS,
    SERIES_KEY,
    WEATHER_MEASURES,
)


def deduplicate_weather(weather: DataFrame) -> DataFrame:
    """Deduplicate weather by site and timestamp to prevent join fan-out, and add `has_weather`.

    Duplicates are expected to be identical. If they differ, the maximum of each measure is used.
    """
    measures = {name: f"max({name})" for name in WEATHER_MEASURES}
    return summarize(weather, ["site_id", "ts"], **measures, has_weather="true")


def building_weather(weather: DataFrame, buildings: DataFrame) -> DataFrame:
    """Left join deduplicated weather to buildings on `site_id`."""
    joined = salted_join(
        buildings, deduplicate_weather(weather), "site_id", "building_id"
    )
    df = union_all([joined, weather_without_buildings(weather, buildings)])
    return df.select("building_id", "ts", *CONTEXT_COLUMNS)


def with_context(df: DataFrame, weather: DataFrame, buildings: DataFrame) -> DataFrame:
    """Enrich each row with building attributes and the site weather at its exact `ts`.

    Both are null for buildings missing from `buildings`. `has_weather` is true where a weather
    record matched.
    """
    return _with_weather(lookup(df, buildings, ["building_id"]), weather, df.columns)


def with_context_in_order(
    df: DataFrame,
    order: GroupOrder,
    source: DataFrame,
    weather: DataFrame,
    buildings: DataFrame,
) -> DataFrame:
    """Apply `with_context` to rows already partitioned by `order`.

    Every series in `df` must occur in `source`. A non-broadcast join with `buildings` would
    repartition the rows, and a later fill would shuffle them back with all the context columns.
    For large inputs, scanning the series keys of `source` is cheaper.
    """
    spark = df.sparkSession
    if (
        partition_count_for_rows(spark, order.row_count)
        <= spark.sparkContext.defaultParallelism
    ):
        return with_context(df, weather, buildings)
    series = lookup(
        source.select(*SERIES_KEY).distinct(), buildings, ["building_id"], "inner"
    )
    return _with_weather(order.attach(df, series), weather, df.columns)


def _with_weather(df: DataFrame, weather: DataFrame, columns: list[str]) -> DataFrame:
    joined = df.join(deduplicate_weather(weather), ["site_id", "ts"], "left")
    return joined.select(*columns, *CONTEXT_COLUMNS, "has_weather")


def mask_without_weather(df: DataFrame, *columns: str) -> DataFrame:
    """Set `columns` to null where no weather record matched.

    This reproduces the merge semantics, where building attributes are joined through weather.
    """
    return df.withColumns(
        {name: F.expr(f"if(has_weather, {name}, null)") for name in columns}
    )


def merge_datasets(
    df: DataFrame, weather: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Return the deduplicated full outer join of `df` with per-building weather.

    Weather-only rows have a null meter, and also a null building if the site has no buildings.
    Input rows without matching weather have null weather and attributes. Input rows, missing hours
    and sites without buildings are built separately so only the narrow input rows are shuffled.
    """
    timeline = union_all([df.distinct(), find_missing_hours(df, weather, buildings)])
    merged = mask_without_weather(
        with_context(timeline, weather, buildings), *ATTRIBUTE_COLUMNS
    )
    return union_all([merged, weather_without_buildings(weather, buildings)]).drop(
        "has_weather"
    )


def weather_without_buildings(weather: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return deduplicated weather records for sites that have no buildings."""
    building_sites = buildings.select("site_id").distinct()
    return deduplicate_weather(weather).join(building_sites, "site_id", "left_anti")
