"""Feature tables for training and scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wattloom.functions.cyclical import cosine, lookup_sine_cosine, sine
from wattloom.operators.frames import summarize, union_all
from wattloom.operators.joins import lookup
from wattloom.plans.merge import with_context
from wattloom.plans.repair import Timeline, repair_requests
from wattloom.plans.silence import find_missing_hours
from wattloom.plans.sizes import SizeLimits, with_size_class
from wattloom.schema import (
    CALENDAR_FEATURES,
    CYCLICAL_FEATURES,
    DERIVED_FEATURES,
    UNORDERED_FEATURES,
)
from wattloom.sources.workspace import (
    ZSTD_WRITE_OPTIONS,
    materialize,
    no_statistics_options,
)

# Source column and period of each cyclical feature. A period of 23 gives hours 0 and 23 the same
# encoding, and the day period is 31 regardless of month length.
CYCLES = {
    "month": ("month", 12),
    "day": ("day", 31),
    "hour": ("hour", 23),
    "wind_dir": ("wind_direction", 360),
}

_CALENDAR_MAX_VALUES = {"month": 12, "day": 31, "hour": 23}

_REPAIRED_OPTIONS = ZSTD_WRITE_OPTIONS | no_statistics_options(UNORDERED_FEATURES)


def with_calendar(
    df: DataFrame, cycles: Mapping[str, tuple[str, float]] = CYCLES
) -> DataFrame:
    """Add date parts, building age, and sine/cosine encodings of the cyclical features."""
    calendar_df = df.selectExpr(
        "*",
        "year(ts) as year",
        "month(ts) as month",
        "day(ts) as day",
        "hour(ts) as hour",
        "year(ts) - year_built as age",
    )
    cyclical_columns = {}
    for cycle, (source_col, period) in cycles.items():
        if source_col in _CALENDAR_MAX_VALUES:
            sin_cos = lookup_sine_cosine(
                source_col, period, _CALENDAR_MAX_VALUES[source_col]
            )
        else:
            sin_cos = sine(source_col, period), cosine(source_col, period)
        cyclical_columns[f"{cycle}_sin"], cyclical_columns[f"{cycle}_cos"] = sin_cos
    return calendar_df.withColumns(cyclical_columns)


def with_derived_features(repaired_df: DataFrame, limits: SizeLimits) -> DataFrame:
    """Add all derived features to gap-filled readings or requests."""
    return with_size_class(with_calendar(repaired_df), limits).select(
        *repaired_df.columns, *DERIVED_FEATURES
    )


def training_size_limits(
    timeline: Timeline, row_counts: DataFrame | None = None
) -> SizeLimits:
    """Fit size limits for the full training table, weighting each building by its row count."""
    if row_counts is None:
        row_counts = summarize(timeline.series_rows(), ["building_id"], rows="count(*)")
    return SizeLimits.fit(
        lookup(row_counts, timeline.observed_buildings(), ["building_id"]), "rows"
    )


def training_features(timeline: Timeline, limits: SizeLimits) -> DataFrame:
    """Build the gap-filled training feature table."""
    return with_derived_features(timeline.repaired(), limits)


def training_table(
    readings: DataFrame,
    weather: DataFrame,
    buildings: DataFrame,
    columns: Sequence[str] = (),
    meter: int | None = None,
) -> tuple[DataFrame, SizeLimits]:
    """Materialize the training table for repeated reads and return it with its size limits.

    By default only the gap-filled columns are stored, as derived features are cheaper to recompute
    than to read. Pass `columns` to prune the stored table and return only those columns.

    Pass `meter` to store and return only that meter's rows. Missing hours and size limits are still
    computed from all meters, which needs no weather join or gap filling for the other meters.
    """
    timeline = Timeline.of(readings, weather, buildings)
    timeline, row_counts = (
        (timeline, None) if meter is None else timeline.of_meter(meter)
    )
    repaired_df = timeline.repaired()
    if columns:
        calendar_df = with_calendar(repaired_df)
        repaired_df = calendar_df.select(
            *(c for c in calendar_df.columns if c in (*columns, "square_feet"))
        )
    repaired_df = materialize(repaired_df, "repaired", **_REPAIRED_OPTIONS)
    limits = (
        SizeLimits.fit(repaired_df)
        if meter is None
        else training_size_limits(timeline, row_counts)
    )
    if columns:
        return with_size_class(repaired_df, limits).select(*columns), limits
    return with_derived_features(repaired_df, limits), limits


def scoring_size_limits(
    requests: DataFrame, weather: DataFrame, buildings: DataFrame
) -> SizeLimits:
    """Fit size limits on the requests and their missing hours, using only rows with weather data."""
    combined_df = union_all(
        [requests, find_missing_hours(requests, weather, buildings)]
    )
    return SizeLimits.fit(
        with_context(combined_df, weather, buildings).filter("has_weather")
    )


def scoring_features(
    requests: DataFrame, weather: DataFrame, buildings: DataFrame, limits: SizeLimits
) -> DataFrame:
    """Build the scoring feature table with one row per request."""
    return with_derived_features(repair_requests(requests, weather, buildings), limits)


def calendar_features(
    requests: DataFrame, weather: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Compute calendar and cyclical features for each request, without gap filling."""
    calendar_df = with_calendar(with_context(requests, weather, buildings))
    return calendar_df.select("row_id", *CALENDAR_FEATURES, *CYCLICAL_FEATURES)
