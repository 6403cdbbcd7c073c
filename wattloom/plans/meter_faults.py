"""Detect meter faults: outages and runs of constant readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import epoch_hour, is_on_the_hour
from wattloom.operators.frames import summarize
from wattloom.operators.ordering import running_window
from wattloom.operators.runs import value_runs
from wattloom.plans.repair import Timeline, time_order
from wattloom.schema import READING_KEY, SERIES_KEY


def max_reading_per_key(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by series and timestamp, keeping the maximum value."""
    return summarize(readings, READING_KEY, meter_reading="max(meter_reading)")


def series_gaps(timeline: Timeline) -> DataFrame:
    """Find gaps longer than one hour between consecutive non-null readings in each series.

    `missing_hours` counts the on-the-hour timestamps inside a gap, and `repaired_hours` counts
    those that have a row in the training table.

    A gap cannot fit within one clock hour, so each series is pre-aggregated by hour. This bounds
    the window partition size by the time range, regardless of reporting frequency.
    """
    is_null_on_the_hour = F.isnull("meter_reading") & is_on_the_hour("ts")
    hourly = summarize(
        timeline.series_rows(),
        [*SERIES_KEY, epoch_hour("ts").alias("hour")],
        first_known="min(ts) filter (where meter_reading is not null)",
        last_known="max(ts) filter (where meter_reading is not null)",
        repaired=F.max(is_null_on_the_hour.cast("int")),
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    # The gap end is exclusive, so a gap ending exactly on the hour does not count that hour.
    ends_on_hour = is_on_the_hour("first_known").cast("int")

    def diff_from_previous(name: str) -> Column:
        return F.col(name) - F.lag(name).over(series_window)

    return (
        hourly.withColumn(
            "repaired_so_far", F.sum("repaired").over(running_window(series_window))
        )
        .filter("first_known is not null")
        .withColumns(
            {
                "gap_start": F.lag("last_known").over(series_window),
                "hours_passed": diff_from_previous("hour"),
                "repairs_passed": diff_from_previous("repaired_so_far"),
            }
        )
        .filter("first_known > gap_start + interval 1 hour")
        .select(
            *SERIES_KEY,
            "gap_start",
            F.col("first_known").alias("gap_end"),
            (F.col("hours_passed") - ends_on_hour).alias("missing_hours"),
            (F.col("repairs_passed") - ends_on_hour * F.col("repaired")).alias(
                "repaired_hours"
            ),
        )
    )


def constant_reading_runs(
    readings: DataFrame, min_duration: timedelta = timedelta(days=1)
) -> DataFrame:
    """Find constant-value runs lasting at least `min_duration`. Missing hours do not end a run."""
    non_null_readings = max_reading_per_key(
        readings.filter("meter_reading is not null")
    )
    is_long_run = F.col("run_end") - F.col("run_start") >= F.lit(min_duration)
    runs = value_runs(
        non_null_readings, time_order(readings), "meter_reading", keep=is_long_run
    )
    return runs.withColumnRenamed("run_rows", "reading_count")
