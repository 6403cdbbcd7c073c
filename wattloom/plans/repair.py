"""Gap repair: insert rows for missing hours, then fill null readings, attributes and weather."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.concurrency import run_concurrently
from wattloom.operators.fills import fill_nulls_in_order
from wattloom.operators.frames import summarize, union_all
from wattloom.operators.joins import semi_join
from wattloom.operators.ordering import GroupOrder
from wattloom.plans.merge import (
    mask_without_weather,
    deduplicate_weather,
    with_context,
    with_context_in_order,
)
from wattloom.plans.silence import find_missing_hours
from wattloom.schema import (
    CONTEXT_COLUMNS,
    FILLED_ATTRIBUTE_COLUMNS,
    READING_COLUMNS,
    READING_KEY,
    REQUEST_COLUMNS,
    SERIES_KEY,
    WEATHER_MEASURES,
)
from wattloom.sources.workspace import materialize

# Sorting by meter first leaves repaired rows in the order needed for meter-partitioned writes.
_METER_FIRST_KEYS = ("meter", "building_id")


def reading_order(readings: DataFrame) -> GroupOrder:
    """Return a per-series ordering by timestamp, with the reading value as a tiebreaker."""
    return GroupOrder.balanced(readings, _METER_FIRST_KEYS, ["ts", "meter_reading"])


def time_order(df: DataFrame) -> GroupOrder:
    """Return a per-series ordering by timestamp only."""
    return GroupOrder.balanced(df, SERIES_KEY, ["ts"])


def meter_sets(readings: DataFrame) -> DataFrame:
    """Return the count and sorted list of distinct meter types reported by each building."""
    series = readings.select(*SERIES_KEY).distinct()
    return series.groupBy("building_id").agg(
        F.count("*").cast("int").alias("meter_count"),
        F.sort_array(F.collect_list("meter")).alias("meters"),
    )


@dataclass(frozen=True)
class Timeline:
    """Deduplicated readings and placeholder rows, the input to every repair stage.

    `placeholder` is null for readings, and otherwise a zero-based index within a missing hour.
    A building with no readings has one placeholder per hour, with a null meter.
    """

    rows: DataFrame
    order: GroupOrder
    readings: DataFrame
    weather: DataFrame
    buildings: DataFrame

    @classmethod
    def of(
        cls, readings: DataFrame, weather: DataFrame, buildings: DataFrame
    ) -> "Timeline":
        """Build the timeline for the given readings.

        Placeholders dominate when readings are sparse, so they then determine the partition count.
        """
        order, building_hours = run_concurrently(
            readings.sparkSession,
            lambda: reading_order(readings),
            lambda: _count_building_hours(weather, buildings),
        )
        order = replace(order, row_count=max(order.row_count, building_hours))
        df = union_all([readings, _build_placeholders(readings, weather, buildings)])
        return cls(order.distinct(df), order, readings, weather, buildings)

    def series_rows(self) -> DataFrame:
        """Return the keys and raw readings of the training rows (those with a non-null meter)."""
        return self.rows.filter("meter is not null")

    def of_meter(self, meter: int) -> tuple["Timeline", DataFrame]:
        """Return one meter's timeline and per-building row counts over all meters, in one pass."""
        value_columns = [
            name for name in self.rows.columns if name not in self.order.slice_keys
        ]
        payload = F.when(F.col("meter") == meter, F.struct(*value_columns)).alias("own")
        counts = summarize(
            self.series_rows(), [*self.order.slice_keys, payload], rows="count(*)"
        )
        counts = materialize(counts, "timeline")
        df = self.order.arrange(
            counts.filter("own is not null").select(*SERIES_KEY, "own.*")
        )
        return replace(self, rows=df), summarize(
            counts, ["building_id"], rows="sum(rows)"
        )

    def with_attributes(self) -> DataFrame:
        """Enrich series rows, populating attributes for buildings with any weather match.

        Every weather timestamp of a site either matches a reading or becomes a placeholder. A
        building therefore matches if its site has any weather, so no per-building window is needed.
        """
        context = self.weather, self.observed_buildings()
        df = with_context_in_order(
            self.series_rows(), self.order, self.readings, *context
        )
        return mask_without_weather(df, "floor_count")

    def in_context(self) -> DataFrame:
        """Enrich rows like `with_attributes`, but include buildings with no readings."""
        df = with_context(self.rows, self.weather, self.observed_buildings())
        return mask_without_weather(df, "floor_count")

    def observed_buildings(self) -> DataFrame:
        """Return buildings at sites with weather data. Only their attributes are joined."""
        return semi_join(self.buildings, self.weather, ["site_id"])

    def repaired(self) -> DataFrame:
        """Apply all repairs. Readings are only forward-filled, so leading nulls remain."""
        df = self.with_attributes()
        filled = fill_nulls_in_order(
            df, self.order, forward=["meter_reading"], both_ways=WEATHER_MEASURES
        )
        return filled.select(*READING_COLUMNS, *CONTEXT_COLUMNS)


def _count_building_hours(weather: DataFrame, buildings: DataFrame) -> int:
    """Count the (building, weather record) pairs that share a site."""
    dfs = weather.selectExpr("site_id", "true as is_report"), buildings.select(
        "site_id"
    )
    pair_count_expr = "count(is_report) * count_if(is_report is null)"
    site_counts = summarize(union_all(dfs), ["site_id"], pairs=pair_count_expr)
    return site_counts.agg(F.sum("pairs")).first()[0] or 0


def _build_placeholders(
    readings: DataFrame, weather: DataFrame, buildings: DataFrame
) -> DataFrame:
    return (
        find_missing_hours(readings, weather, buildings)
        .join(meter_sets(readings), "building_id", "left")
        .selectExpr("building_id", "ts", "posexplode_outer(meters) as (number, meter)")
        .selectExpr(*READING_KEY, "coalesce(number, 0) as placeholder")
    )


def build_placeholder_rows(
    readings: DataFrame, weather: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Return the rows inserted by repair: one per missing hour and meter, with a null reading."""
    placeholders = _build_placeholders(readings, weather, buildings).filter(
        "meter is not null"
    )
    df = placeholders.selectExpr(*READING_KEY, "double(null) as meter_reading")
    return with_context(df, weather, buildings).drop("has_weather")


def repair_requests(
    requests: DataFrame, weather: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Enrich requests with filled weather, plus attributes for series with any weather match."""
    order = GroupOrder.balanced(requests, _METER_FIRST_KEYS, ["ts", "row_id"])
    merged = with_context_in_order(
        order.arrange(requests), order, requests, weather, buildings
    )
    masked = mask_without_weather(merged, "floor_count")
    filled = fill_nulls_in_order(
        masked, order, both_ways=[*WEATHER_MEASURES, "has_weather"]
    )
    return mask_without_weather(filled, *FILLED_ATTRIBUTE_COLUMNS).select(
        *REQUEST_COLUMNS, *CONTEXT_COLUMNS
    )


def with_forward_filled_readings(df: DataFrame, order: GroupOrder) -> DataFrame:
    """Forward-fill `meter_reading`, recording the `raw_reading` and each value's `source_ts`."""
    with_lineage = df.withColumns(
        {
            "raw_reading": F.col("meter_reading"),
            "source_ts": F.when(F.isnotnull("meter_reading"), F.col("ts")),
        }
    )
    return fill_nulls_in_order(
        with_lineage, order, forward=["meter_reading", "source_ts"]
    )


def forward_fill_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and forward-fill nulls within each series, without adding rows."""
    order = reading_order(readings)
    filled = with_forward_filled_readings(order.distinct(readings), order)
    return filled.select(*READING_KEY, "raw_reading", "meter_reading", "source_ts")


def backward_fill_weather(weather: DataFrame) -> DataFrame:
    """Deduplicate weather and backward-fill null measures within each site."""
    order = GroupOrder.balanced(weather, ["site_id"], ["ts"]).reversed()
    return fill_nulls_in_order(
        deduplicate_weather(weather), order, WEATHER_MEASURES
    ).drop("has_weather")


def fill_series_weather(
    readings: DataFrame, weather: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Join weather to each reading timestamp, then forward- and backward-fill it per series.

    `filled_count` is the number of measures filled in each row.
    """
    order = time_order(readings)
    non_null_count = F.expr(
        " + ".join(f"int({name} is not null)" for name in WEATHER_MEASURES)
    )
    df = order.distinct(readings.select(*READING_KEY))
    df = with_context_in_order(df, order, readings, weather, buildings)
    filled = fill_nulls_in_order(
        df.withColumn("known_before", non_null_count), order, both_ways=WEATHER_MEASURES
    )
    filled_count = non_null_count - F.col("known_before")
    return filled.select(
        *READING_KEY, *WEATHER_MEASURES, filled_count.alias("filled_count")
    )
