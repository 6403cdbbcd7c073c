"""Join the readings and weather streams regardless of arrival order."""

from pyspark.sql import DataFrame

from wattloom.concurrency import run_concurrently
from wattloom.operators.frames import union_labelled
from wattloom.operators.joins import semi_join
from wattloom.schema import (
    CONTEXT_COLUMNS,
    READING_COLUMNS,
    READINGS_SCHEMA,
    WEATHER_SCHEMA,
    build_schema,
)
from wattloom.streaming.deduplication import append_new_rows, open_daily_table
from wattloom.streaming.feeds import StreamJob


def join_weather(
    readings: DataFrame, weather: DataFrame, buildings: DataFrame, output: str
) -> StreamJob:
    """Enrich deduplicated readings with building and weather data, appending each once matched.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict its state.
    Both sides are buffered in tables instead, and each joined row is written by the micro-batch
    that completes the match. A batch reads only the date partitions of its own new rows.
    """
    spark = readings.sparkSession
    readings_table = open_daily_table(spark, f"{output}/readings", READINGS_SCHEMA)
    weather_table = open_daily_table(spark, f"{output}/weather", WEATHER_SCHEMA)
    output_table = open_daily_table(
        spark, f"{output}/table", build_schema(*READING_COLUMNS, *CONTEXT_COLUMNS)
    )

    def enrich_readings(readings_df: DataFrame, weather_df: DataFrame) -> DataFrame:
        return readings_df.join(buildings, "building_id").join(
            weather_df, ["site_id", "ts"]
        )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: append_new_rows(
                readings_table, batch.filter("feed = 'readings'"), batch_id
            ),
            lambda: append_new_rows(
                weather_table, batch.filter("feed = 'weather'"), batch_id
            ),
        )
        new_readings, new_weather = (
            table.read_batch(batch_id) for table in (readings_table, weather_table)
        )
        available_weather = weather_table.read(
            batch_id + 1, readings_table.batch_partitions(batch_id)
        )
        prior_readings = readings_table.read(
            batch_id, weather_table.batch_partitions(batch_id)
        )
        candidate_readings = semi_join(prior_readings, new_weather, ["ts"])
        enriched = enrich_readings(new_readings, available_weather).unionByName(
            enrich_readings(candidate_readings, new_weather)
        )
        output_table.append(enriched, batch_id)

    combined_stream = union_labelled({"readings": readings, "weather": weather}, "feed")
    return StreamJob(combined_stream, store_batch, output_table.read, output)
