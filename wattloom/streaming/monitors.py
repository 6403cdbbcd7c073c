"""Streaming metrics for the meter readings feed.

Readings are counted however late they arrive, so there is no watermark and daily aggregates would
grow the state store without bound. They are stored in tables instead: each micro-batch reads only
its own date partitions and upserts only the rows that it changes.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import to_calendar_date, timestamp_ntz_literal
from wattloom.operators.frames import cached, empty_frame, summarize
from wattloom.operators.joins import lookup, semi_join
from wattloom.plans.accuracy import POOLED_RMSLE, pair_errors
from wattloom.plans.model_inputs import DEFAULT_CUTOFF
from wattloom.plans.silence import (
    build_reported_hour_masks,
    find_missing_hours_from_masks,
)
from wattloom.schema import READINGS_SCHEMA, SERIES_KEY
from wattloom.sources.stored import KeyedTable
from wattloom.streaming.deduplication import append_new_rows, open_daily_table
from wattloom.streaming.feeds import StreamJob


def daily_quality(readings: DataFrame, buildings: DataFrame, output: str) -> StreamJob:
    """Track row, null, zero and negative counts per site, meter and day.

    Readings from unregistered buildings are grouped under a null `site_id`.
    """
    sites = buildings.select("building_id", "site_id")
    keys = ["site_id", "meter", "reading_date"]
    additive_metrics = {
        "row_count": "count(*)",
        "null_readings": "count_if(meter_reading is null)",
        "zero_readings": "count_if(meter_reading = 0)",
        "negative_readings": "count_if(meter_reading < 0)",
        "total": "sum(meter_reading)",
    }

    def compute_metrics(batch: DataFrame) -> DataFrame:
        # Pre-aggregate before the join to avoid skew from high-volume buildings.
        series_day_keys = [*SERIES_KEY, "reading_date"]
        daily_metrics = summarize(
            _with_reading_date(batch),
            series_day_keys,
            **additive_metrics,
            max_reading="max(meter_reading)",
        )
        return lookup(daily_metrics, sites, ["building_id"])

    merge_exprs = {name: f"sum({name})" for name in additive_metrics} | {
        "max_reading": "max(max_reading)"
    }
    job = _build_incremental_aggregation(
        readings, compute_metrics, keys, merge_exprs, output
    )
    mean_expr = "try_divide(total, row_count - null_readings) as mean_reading"
    columns = "* except (total, max_reading)", mean_expr, "max_reading"
    return replace(job, result=lambda: job.result().selectExpr(*columns))


def series_state(readings: DataFrame, output: str) -> StreamJob:
    """Track each series' row count, time range and latest non-null reading (for forward fill)."""
    state = summarize(
        readings,
        SERIES_KEY,
        row_count="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        known="max(if(meter_reading is null, null, (ts, meter_reading)))",
    )
    flat_state = state.selectExpr(
        "* except (known)",
        "known.ts as known_ts",
        "known.meter_reading as known_reading",
    )
    table = KeyedTable(
        readings.sparkSession, f"{output}/table", flat_state.schema, SERIES_KEY
    )

    def store_batch(updates: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Force evaluation on replay: Spark saves a batch's state only when it is computed.
            updates.count()
        table.upsert(updates, batch_id)

    return StreamJob(flat_state, store_batch, table.read, output, output_mode="update")


def daily_missing_hours(
    readings: DataFrame, weather: DataFrame, buildings: DataFrame, output: str
) -> StreamJob:
    """Count the hours with weather data but no meter reading yet, per building and day.

    Only buildings that have reported readings are included.
    """
    keys = ["building_id", "day_start"]
    merge_exprs = {"reported": "bit_or(reported)"}
    job = _build_incremental_aggregation(
        readings,
        partial(build_reported_hour_masks, weather=weather),
        keys,
        merge_exprs,
        output,
    )

    def read_result() -> DataFrame:
        reported_masks = job.result()
        reporting_buildings = buildings.join(reported_masks, "building_id", "left_semi")
        missing_hours = summarize(
            _with_reading_date(
                find_missing_hours_from_masks(
                    reported_masks, weather, reporting_buildings
                )
            ),
            ["building_id", "site_id", "reading_date"],
            silent_hours="count(*)",
            first_silent_ts="min(ts)",
        )
        site_day_keys = ["site_id", "reading_date"]
        expected_hours = summarize(
            _with_reading_date(weather),
            site_day_keys,
            expected_hours="count(distinct ts)",
        )
        return lookup(missing_hours, expected_hours, site_day_keys).select(
            "building_id",
            "reading_date",
            "expected_hours",
            "silent_hours",
            "first_silent_ts",
        )

    return replace(job, result=read_result)


def error_monitor(
    readings: DataFrame,
    predictions: DataFrame,
    output: str,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> StreamJob:
    """Track each meter's daily RMSLE over the deduplicated readings after `cutoff`.

    `predictions` contains a `prediction` column and the keys that join it to the readings: either
    the series key alone, or the series key and a timestamp.
    """
    keys = ["meter", "reading_date"]
    join_keys = [name for name in predictions.columns if name != "prediction"]
    readings_table = open_daily_table(
        readings.sparkSession, f"{output}/readings", READINGS_SCHEMA
    )

    def compute_metrics(batch: DataFrame) -> DataFrame:
        return pair_errors(
            _with_reading_date(batch).join(predictions, join_keys, "left"), keys
        )

    merge_exprs = {name: f"sum({name})" for name in ("used_pairs", "skipped_pairs")}
    recent_readings = readings.filter(F.col("ts") > timestamp_ntz_literal(cutoff))
    job = _build_incremental_aggregation(
        recent_readings,
        compute_metrics,
        keys,
        merge_exprs | {"rmsle": POOLED_RMSLE},
        output,
    )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(readings_table, batch, batch_id)
        job.store_batch(readings_table.read_batch(batch_id), batch_id)

    return replace(job, store_batch=store_batch)


def _with_reading_date(df: DataFrame) -> DataFrame:
    return df.withColumn("reading_date", to_calendar_date("ts"))


def _build_incremental_aggregation(
    stream: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    merge_exprs: Mapping[str, str],
    output: str,
) -> StreamJob:
    """Build a job that merges each micro-batch's metrics into a stored table.

    The table's partition date is derived from the last column in `keys`.
    """
    spark = stream.sparkSession

    def merge_metrics(partial_metrics: DataFrame) -> DataFrame:
        return summarize(partial_metrics, keys, **merge_exprs)

    schema = merge_metrics(compute_metrics(empty_frame(spark, stream.schema))).schema
    table = KeyedTable(
        spark, f"{output}/table", schema, keys, to_calendar_date(keys[-1])
    )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(merge_metrics(compute_metrics(batch))) as batch_metrics:
            existing_metrics = semi_join(
                table.read(batch_id, table.partitions_of(batch_metrics)),
                batch_metrics,
                keys,
            )
            table.upsert(
                merge_metrics(existing_metrics.unionByName(batch_metrics)), batch_id
            )

    return StreamJob(stream, store_batch, table.read, output)
