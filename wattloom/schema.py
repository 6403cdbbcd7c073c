"""Column groups and explicit schemas for the energy tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SERIES_KEY = ("building_id", "meter")
READING_KEY = (*SERIES_KEY, "ts")
READING_COLUMNS = (*READING_KEY, "meter_reading")
REQUEST_COLUMNS = ("row_id", *READING_KEY)

# floor_count is too sparse to be a model feature, so it is never imputed.
FILLED_ATTRIBUTE_COLUMNS = ("site_id", "primary_use", "square_feet", "year_built")
ATTRIBUTE_COLUMNS = (*FILLED_ATTRIBUTE_COLUMNS, "floor_count")

WEATHER_MEASURES = (
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
)
CONTEXT_COLUMNS = (*ATTRIBUTE_COLUMNS, *WEATHER_MEASURES)

CALENDAR_FEATURES = ("year", "month", "day", "hour", "age")
CYCLICAL_FEATURES = tuple(
    f"{cycle}_{func}"
    for cycle in ("month", "day", "hour", "wind_dir")
    for func in ("sin", "cos")
)
DERIVED_FEATURES = (*CALENDAR_FEATURES, "square_feet_profile", *CYCLICAL_FEATURES)

# Feature rows are clustered by series, so each Parquet page spans a wide range of these values.
UNORDERED_FEATURES = (*CONTEXT_COLUMNS, *DERIVED_FEATURES)

# These columns must be non-null in every input table.
KEY_COLUMNS = ("row_id", "update_id", "site_id", *READING_KEY, "received_at")

# Files exchanged with other systems call the time column "timestamp".
FILE_HEADER_NAMES = {"ts": "timestamp"}

_COLUMN_TYPES = {
    **dict.fromkeys(
        ("building_id", "site_id", "row_id", "update_id", "square_feet", "line_no"),
        LongType(),
    ),
    **dict.fromkeys(
        ("meter", "year_built", "floor_count", *CALENDAR_FEATURES), IntegerType()
    ),
    **dict.fromkeys(
        ("meter_reading", "filled_reading", *WEATHER_MEASURES, *CYCLICAL_FEATURES),
        DoubleType(),
    ),
    **dict.fromkeys(("ts", "received_at", "source_ts"), TimestampNTZType()),
    **dict.fromkeys(
        ("primary_use", "square_feet_profile", "file_name", "line"), StringType()
    ),
}


def build_schema(*columns: str) -> StructType:
    """Build a schema from column names; a column has the same type in every table."""
    return StructType([StructField(name, _COLUMN_TYPES[name]) for name in columns])


READINGS_SCHEMA = build_schema(*READING_COLUMNS)
WEATHER_SCHEMA = build_schema("site_id", "ts", *WEATHER_MEASURES)
BUILDINGS_SCHEMA = build_schema("building_id", *ATTRIBUTE_COLUMNS)
REQUESTS_SCHEMA = build_schema(*REQUEST_COLUMNS)
READING_UPDATES_SCHEMA = build_schema("update_id", *READING_COLUMNS, "received_at")
LINES_SCHEMA = build_schema("file_name", "line_no", "line")
TRAINING_FEATURES_SCHEMA = build_schema(
    *READING_COLUMNS, *CONTEXT_COLUMNS, *DERIVED_FEATURES
)
SCORING_FEATURES_SCHEMA = build_schema(
    *REQUEST_COLUMNS, *CONTEXT_COLUMNS, *DERIVED_FEATURES
)
FORECAST_SCHEMA = build_schema("row_id", "meter", "meter_reading")

INPUT_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "weather": WEATHER_SCHEMA,
    "buildings": BUILDINGS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "weather_scoring": WEATHER_SCHEMA,
    "reading_updates": READING_UPDATES_SCHEMA,
    "reading_lines": LINES_SCHEMA,
    "weather_lines": LINES_SCHEMA,
    "building_lines": LINES_SCHEMA,
}
FORECAST_INPUTS = ("readings", "weather", "buildings", "requests", "weather_scoring")
