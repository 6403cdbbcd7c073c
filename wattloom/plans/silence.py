"""Find missing hours: timestamps where a building has site weather but no meter readings.

Expanding every building to every weather timestamp would produce a table as large as the readings,
and an anti join would shuffle both. Instead, each weather timestamp is split into its hour of day,
encoded as one bit in a bitmask, and the remainder, `day_start`. Readings are aggregated to one mask
per building and day before any shuffle, regardless of reporting frequency, and only unset bits are
expanded back into rows. `day_start` retains the minutes, so the result is exact even for weather
timestamps that are not on the hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.frames import summarize
from wattloom.operators.joins import salted_join, lookup


def find_missing_hours(
    readings: DataFrame, weather: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Return `building_id` and `ts` for each missing hour, including buildings with no readings."""
    masks = build_reported_hour_masks(readings, weather)
    return find_missing_hours_from_masks(masks, weather, buildings).select(
        "building_id", "ts"
    )


def build_reported_hour_masks(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Build a `reported` bitmask of weather timestamps with readings, per building and `day_start`.

    Readings at other timestamps are grouped under a null `day_start`, so every building with
    readings has a row.
    """
    hour_bits = _with_hour_bit(weather.select("ts").distinct())
    joined = lookup(readings, hour_bits, ["ts"])
    return summarize(joined, ["building_id", "day_start"], reported="bit_or(hour_bit)")


def find_missing_hours_from_masks(
    masks: DataFrame, weather: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Return each building's site weather timestamps that are unset in its `reported` bitmasks."""
    expected_masks = summarize(
        _with_hour_bit(weather), ["site_id", "day_start"], expected="bit_or(hour_bit)"
    )
    return (
        salted_join(
            buildings.select("building_id", "site_id"),
            expected_masks,
            "site_id",
            "building_id",
        )
        .join(masks, ["building_id", "day_start"], "left")
        .withColumn("silent", F.expr("expected & ~coalesce(reported, 0)"))
        .filter("silent != 0")
        .withColumn("hour", F.expr("explode(sequence(0, 23))"))
        .filter("bit_get(silent, hour) = 1")
        .selectExpr(
            "building_id", "site_id", "day_start + interval 1 hour * hour as ts"
        )
    )


def _with_hour_bit(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "ts - interval 1 hour * hour(ts) as day_start",
        "shiftleft(1, hour(ts)) as hour_bit",
    )
