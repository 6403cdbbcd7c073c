"""A buildings table that is too large to broadcast is joined without reshuffling the readings."""

import re

import pytest

from tests.support import settings
from wattloom.operators.ordering import MIN_SLICE_ROWS_SETTING, TASK_ROWS_SETTING
from wattloom.plans.repair import Timeline
from wattloom.sources.inputs import Inputs


def force_many_tasks(spark, df):
    return settings(
        spark, {MIN_SLICE_ROWS_SETTING: 2, TASK_ROWS_SETTING: df.count() // 12}
    )


def test_readings_are_not_shuffled_with_weather_or_building_columns(
    spark, odd_folder, capsys
):
    readings_df, weather_df, buildings_df = Inputs(spark, odd_folder).training
    with force_many_tasks(spark, readings_df):
        # A DataFrame built from local rows has no size statistics, so Spark won't broadcast it.
        local_buildings_df = spark.createDataFrame(
            buildings_df.collect(), buildings_df.schema
        )
        Timeline.of(readings_df, weather_df, local_buildings_df).repaired().explain(
            "formatted"
        )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    reading_shuffles = [
        cols for cols in shuffle_inputs if " ts#" in cols and " meter_reading#" in cols
    ]
    assert reading_shuffles and not any(
        re.search("temperature|primary_use", cols) for cols in reading_shuffles
    )
