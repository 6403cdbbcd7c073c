"""Tests that placeholder rows are counted when sizing gap-repair partitions."""

from pyspark.sql import functions as F

from tests.support import timestamp_at, settings, table
from tests.test_skew import get_max_group_size
from wattloom.operators.ordering import TASK_ROWS_SETTING
from wattloom.plans.repair import Timeline


def test_partition_size_is_bounded_for_sparse_readings(spark):
    buildings_df = table(spark, "buildings", [(0, 0)]).drop("building_id")
    buildings_df = buildings_df.withColumn(
        "building_id", F.expr("explode(sequence(1L, 400L))")
    )
    readings_df = table(
        spark,
        "readings",
        [(building_id, 0, timestamp_at(0), 1.0) for building_id in range(1, 401)],
    )
    weather_df = table(
        spark, "weather", [(0, timestamp_at(hour)) for hour in range(50)]
    )
    with settings(spark, {TASK_ROWS_SETTING: 500}):
        timeline_df = Timeline.of(readings_df, weather_df, buildings_df).rows
    assert timeline_df.count() == 20_000
    assert (
        get_max_group_size(
            timeline_df.withColumn("task", F.spark_partition_id()), "task"
        )
        < 1500
    )
