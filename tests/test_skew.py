"""Test that tasks stay balanced when one hot key accounts for a third of the rows."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import settings
from wattloom.jobs.features import build_training_features
from wattloom.operators.joins import salted_join, lookup
from wattloom.operators.ordering import (
    MIN_SLICE_ROWS_SETTING,
    TASK_ROWS_SETTING,
    GroupOrder,
)
from wattloom.queries.catalog import QUERIES
from wattloom.sources.inputs import Inputs
from wattloom.sources.stored import KeyedTable

ROW_COUNT = 30_000
HOT_KEY_EXPR = "if(id % 3 = 0, 0, id) as k"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def get_max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "time",
    ["id", "if(id < 100, id * 1e9, id)", "0"],
    ids=["steady", "burst", "one instant"],
)
def test_skewed_group_is_split_into_small_slices(spark, time):
    df = spark.range(ROW_COUNT).selectExpr(HOT_KEY_EXPR, f"{time} as t", "id as v")
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 100}):
        order = GroupOrder.balanced(df, ["k"], ["t", "v"])
    assert get_max_group_size(order.tag(df), *order.slice_keys) < ROW_COUNT / 12


def test_small_groups_are_not_sliced(spark):
    df = spark.range(ROW_COUNT).selectExpr("id div 10 as k", "id as t")
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 100}):
        assert not GroupOrder.balanced(df, ["k"], ["t"]).is_sliced


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark, capsys):
    facts_df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        HOT_KEY_EXPR, "id", "md5(string(id)) as v"
    )
    totals_df = spark.range(ROW_COUNT).groupBy(F.expr("id div 2 as k")).count()
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        window = Window.partitionBy("k", "id")
        joined_df = lookup(facts_df, totals_df, ["k"]).withColumn(
            "n", F.max("count").over(window)
        )
        assert len(joined_df.collect()) == ROW_COUNT
        assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize(
    "overrides", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_salted_join_distributes_hot_key_across_tasks(spark, overrides):
    left_df = spark.range(600).selectExpr("id", "id div 1000 as k")
    right_df = spark.range(50).selectExpr("id as day", "id div 1000 as k")
    with settings(spark, overrides):
        joined_df = salted_join(left_df, right_df, "k", "id").withColumn(
            "task", F.spark_partition_id()
        )
        assert joined_df.count() == ROW_COUNT
        assert get_max_group_size(joined_df, "task") < ROW_COUNT / 4


@pytest.mark.parametrize(
    "name",
    [
        "model_inputs",
        "merge_datasets",
        "time_series_folds",
        "series_gaps",
        "worst_series",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, odd_folder, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, odd_folder), capsys)
    for operator in ("Python", "Pandas", "Cartesian", "NestedLoop", "SinglePartition"):
        assert operator not in plan


@pytest.mark.parametrize(
    "overrides", [{}, {MIN_SLICE_ROWS_SETTING: 2}], ids=["whole", "sliced"]
)
def test_training_table_shuffles_readings_without_weather_or_building_columns(
    spark, odd_folder, tmp_path, capsys, monkeypatch, overrides
):
    plans, original_replace = [], KeyedTable.replace

    def explain_and_replace(table, df):
        df.collect()
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_replace(table, df)

    monkeypatch.setattr(KeyedTable, "replace", explain_and_replace)
    with settings(spark, overrides):
        build_training_features(Inputs(spark, odd_folder), str(tmp_path))
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans[0])
    reading_inputs = [
        cols for cols in exchange_inputs if " ts#" in cols and "meter_reading" in cols
    ]
    assert reading_inputs and not any(
        re.search("temperature|primary_use", line) for line in reading_inputs
    )


@pytest.mark.parametrize("step", ["distinct", "arrange"])
def test_partition_count_scales_to_bound_rows_per_task(spark, step):
    df = spark.range(ROW_COUNT).selectExpr(HOT_KEY_EXPR, "id as t")
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 100, TASK_ROWS_SETTING: 1000}):
        result_df = getattr(GroupOrder.balanced(df, ["k"], ["t"]), step)(df)
    assert (
        get_max_group_size(result_df.withColumn("task", F.spark_partition_id()), "task")
        < 3000
    )


def test_distinct_deduplicates_without_hash_aggregate(spark, capsys):
    value_expr = "array(0D, double('-0.0'), double('nan'), null, 1D)[id % 5] as v"
    df = spark.range(400).selectExpr(
        "id % 2 as k", "nullif(id % 3, 0) as t", value_expr
    )
    distinct_df = GroupOrder(["k"], ["t"]).distinct(df)
    assert sorted(map(repr, distinct_df.collect())) == sorted(
        map(repr, df.distinct().collect())
    )
    assert "HashAggregate" not in get_query_plan(distinct_df, capsys)
