"""Forward-fill null readings incrementally, updating the filled values as late readings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType

from wattloom.concurrency import run_concurrently
from wattloom.functions.clock import to_calendar_date
from wattloom.operators.frames import cached, collect_bounded, summarize, union_all
from wattloom.operators.joins import lookup, semi_join
from wattloom.operators.ordering import partition_count_for_rows
from wattloom.plans.repair import forward_fill_readings
from wattloom.schema import (
    READING_COLUMNS,
    READING_KEY,
    READINGS_SCHEMA,
    SERIES_KEY,
    build_schema,
)
from wattloom.sources.stored import MAX_PARTITIONS, AppendTable, KeyedTable
from wattloom.streaming.deduplication import open_daily_table
from wattloom.streaming.feeds import StreamJob

SERIES_DAY_KEY = (*SERIES_KEY, "day")
FILLS_SCHEMA = build_schema(*READING_KEY, "filled_reading", "source_ts")

# `edges` holds the date ranges in which a series has non-null values, as alternating inclusive
# start and exclusive end dates. Its length grows with the number of outages, not of days.
DATE_RANGES_SCHEMA = build_schema(*SERIES_KEY).add("edges", ArrayType(DateType()))


def forward_fill(readings: DataFrame, output: str) -> StreamJob:
    """Fill each null reading with its series' latest non-null value at or before that timestamp.

    Each batch is combined with only the relevant history. Filling a null requires the stored values
    from its day and from the series' previous day with data. A new value may change existing fills
    from its day through the series' next day with data. The date ranges table identifies those
    days, so all other partitions are pruned.
    """
    spark = readings.sparkSession
    values_table = open_daily_table(spark, f"{output}/known", READINGS_SCHEMA)
    date_ranges_table = KeyedTable(
        spark, f"{output}/calendars", DATE_RANGES_SCHEMA, SERIES_KEY
    )
    fills_table = KeyedTable(
        spark, f"{output}/table", FILLS_SCHEMA, READING_KEY, to_calendar_date("ts")
    )

    def upsert_fills(batch_df: DataFrame, days_df: DataFrame, batch_id: int) -> None:
        input_dfs = [
            batch_df,
            _read_fill_sources(values_table, days_df, batch_id),
            _read_affected_fills(fills_table, days_df, batch_id),
        ]
        filled_df = forward_fill_readings(union_all(input_dfs).select(*READING_COLUMNS))
        updates_df = filled_df.filter("raw_reading is null")
        fills_table.upsert(
            updates_df.withColumnRenamed("meter_reading", "filled_reading"), batch_id
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _find_nearest_stored_days(batch_df, date_ranges_table.read(batch_id))
        ) as days_df:
            run_concurrently(
                spark,
                lambda: upsert_fills(batch_df, days_df, batch_id),
                lambda: values_table.append(
                    _repartition_values_by_time(batch_df), batch_id
                ),
                lambda: date_ranges_table.upsert(
                    _extend_date_ranges(days_df), batch_id
                ),
            )

    return StreamJob(readings, write_batch, fills_table.read, output)


def _repartition_values_by_time(batch_df: DataFrame) -> DataFrame:
    """Range-partition the batch's non-null readings by timestamp.

    Partition size is bounded because each task sorts all its rows to write them by date. Each task
    covers a contiguous time range, so it writes few files.
    """
    non_null_df = batch_df.filter("meter_reading is not null")
    num_partitions = partition_count_for_rows(
        batch_df.sparkSession, non_null_df.count()
    )
    return (
        non_null_df.repartitionByRange(
            num_partitions, "ts", *SERIES_KEY, "meter_reading"
        )
        if num_partitions > 1
        else non_null_df
    )


def _find_nearest_stored_days(
    batch_df: DataFrame, date_ranges_df: DataFrame
) -> DataFrame:
    """Find the previous and next days with stored values for each series and day in the batch."""
    days_df = summarize(
        batch_df.withColumn("day", to_calendar_date("ts")),
        SERIES_DAY_KEY,
        has_null="bool_or(meter_reading is null)",
        first_value_ts="min(ts) filter (where meter_reading is not null)",
    )
    empty_boundaries = F.array().cast("array<date>")
    joined_df = lookup(days_df, date_ranges_df, SERIES_KEY).withColumn(
        "edges", F.coalesce("edges", empty_boundaries)
    )

    def has_values(day_expr: str) -> str:
        return f"size(filter(edges, edge -> edge <= {day_expr})) % 2 = 1"

    previous_range_end = "array_max(filter(edges, edge -> edge < day))"
    next_range_start = "array_min(filter(edges, edge -> edge > day + 1))"
    return joined_df.selectExpr(
        "*",
        f"{has_values('day')} as has_stored_values",
        f"if({has_values('day - 1')}, day, {previous_range_end}) - 1 as previous_day",
        f"if({has_values('day + 1')}, day + 1, {next_range_start}) as next_day",
    )


def _extend_date_ranges(days_df: DataFrame) -> DataFrame:
    """Merge the days that received their first value into each series' date ranges.

    Each new day adds the boundaries `day` and `day + 1`. Boundaries that occur twice are dropped,
    which merges adjacent ranges.
    """
    new_days_df = summarize(
        days_df.filter("first_value_ts is not null and not has_stored_values"),
        [*SERIES_KEY, "edges"],
        days="collect_list(day)",
    )
    boundaries = F.explode(
        F.concat("edges", "days", F.transform("days", lambda day: day + 1))
    )
    counts_df = (
        new_days_df.select(*SERIES_KEY, boundaries.alias("edge"))
        .groupBy(*SERIES_KEY, "edge")
        .count()
    )
    return summarize(
        counts_df.filter("count = 1"),
        SERIES_KEY,
        edges="sort_array(collect_list(edge))",
    )


def _read_fill_sources(
    values_table: AppendTable, days_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read the stored values that are candidates for filling the batch's nulls."""
    required_days_df = days_df.filter("has_null").selectExpr(
        *SERIES_KEY, "explode(array(day, previous_day)) as day"
    )
    stored_df = values_table.read(
        batch_id, values_table.partitions_of(required_days_df.selectExpr("day as ts"))
    )
    return semi_join(
        stored_df.withColumn("day", to_calendar_date("ts")),
        required_days_df,
        SERIES_DAY_KEY,
    )


def _read_affected_fills(
    fills_table: KeyedTable, days_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read the fills that new values may change, unpivoting each into its null and source rows."""
    days_with_values_df = days_df.filter("first_value_ts is not null")
    affected_ranges_df = summarize(
        days_with_values_df,
        ["day"],
        last="string(max(nvl(next_day, date '9999-12-31')))",
    )
    affected_ranges = collect_bounded(
        affected_ranges_df.selectExpr("string(day)", "last"), MAX_PARTITIONS, "days"
    )
    dates = [
        date
        for date in fills_table.partitions(batch_id)
        if any(start <= date <= end for start, end in affected_ranges)
    ]
    earliest_ts_df = summarize(
        days_with_values_df, SERIES_KEY, earliest_ts="min(first_value_ts)"
    )
    return (
        lookup(fills_table.read(batch_id, dates), earliest_ts_df, SERIES_KEY, "inner")
        .filter("ts >= earliest_ts")
        .selectExpr(
            *SERIES_KEY,
            "stack(2, ts, null, source_ts, filled_reading) as (ts, meter_reading)",
        )
        .filter("ts is not null")
    )
