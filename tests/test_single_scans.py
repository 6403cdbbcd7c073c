"""Tests that jobs read only the files they need and avoid redundant scans of large tables."""

import os
from pathlib import Path

import pandas as pd
import pytest
from pyspark import TaskContext

from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_rows,
    run_sql,
    settings,
)
from wattloom.jobs import features as feature_jobs
from wattloom.jobs.features import build_scoring_features, build_training_features
from wattloom.models.training_set import TrainingSet
from wattloom.operators.folds import with_folds, with_ranked_folds
from wattloom.operators.frames import small_frame, summarize
from wattloom.operators.grouped import apply_to_group_batches
from wattloom.operators.ordering import GroupOrder
from wattloom.operators.profile import null_counts, observe_null_counts
from wattloom.plans.model_inputs import (
    holdout_rows,
    train_rows,
    with_time_folds_and_position,
)
from wattloom.queries.repair import grouped_apply_in_batches
from wattloom.queries.sql import load_statement
from wattloom.sources.inputs import Inputs
from wattloom.sources.meter_folders import MeterPartitionedTable
from wattloom.sources.stored import SubpartitionedKeyedTable
from wattloom.sources.workspace import write_table

ROW_SCHEMA = "k int, meter int, v string"
ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def stored(spark, odd_folder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("features")
    return build_training_features(Inputs(spark, odd_folder), str(output_dir))


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_holdout_prunes_meter_partitions_after_upsert(spark, stored, tmp_path):
    df = stored.table.read()
    features_copy = feature_jobs.TrainingFeatures(spark, str(tmp_path))
    features_copy.table.replace(df)
    features_copy.table.upsert(df.where("building_id = 1"))
    other_files = [
        file
        for file in tmp_path.rglob("meter=*/*.parquet")
        if file.parent.name != "meter=1"
    ]
    for file in other_files:
        file.write_text("corrupted on purpose")
    actual_df, expected_df = (
        holdout_rows(t).where("meter = 1") for t in (features_copy.table.read(), df)
    )
    assert other_files and not expected_df.isEmpty()
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        features_copy.table.read().collect()


def test_upsert_moves_key_between_partitions_and_refreshes_summaries(spark, tmp_path):
    table, expected = (
        SubpartitionedKeyedTable(
            spark, str(tmp_path), ROW_SCHEMA, ["k"], "meter", max_changes=2
        ),
        [],
    )
    batches = [
        [(1, 0, "a"), (1, 3, "b"), (2, 3, "c")],
        [(1, 0, "d")],
        [],
        [(2, None, "e")],
    ]
    for batch_index, rows in enumerate([*batches, [(1, 3, "f"), (None, 5, "g")]]):
        (table.upsert if batch_index else table.replace)(
            small_frame(spark, rows, ROW_SCHEMA)
        )
        expected = [
            row for row in expected if row[0] not in [new_row[0] for new_row in rows]
        ] + rows
        assert_same_rows(collect_rows(table.read()), expected)
        expected_meter_3 = [row for row in expected if row[1] == 3]
        assert_same_rows(
            collect_rows(table.read().where("meter = 3")), expected_meter_3
        )
        assert table.summary("size", lambda df: df.groupBy().count()).first()[0] == len(
            expected
        )
    mtimes_before = set(map(os.path.getmtime, tmp_path.rglob("*")))
    table.summary("size", lambda df: df.groupBy().count())
    assert set(map(os.path.getmtime, tmp_path.rglob("*"))) == mtimes_before


@pytest.mark.parametrize(
    ("hours", "scans"), [(0, 1), (0.75, 2)], ids=["full hour", "inside one"]
)
def test_folds_from_stored_counts_match_ranked_folds_without_extra_scans(
    stored, hours, scans
):
    cutoff = timestamp_at(hours, "2016-10-31")
    features_df = stored.table.read()
    assert list(Path(stored.path).rglob("hourly_counts-*.complete"))
    instrumented_df, rows_read = with_row_counter(features_df)
    training_set = TrainingSet.of(
        instrumented_df, stored.size_limits(), cutoff, 5, stored.hourly_counts()
    )
    actual_df = summarize(
        training_set.examples, ["meter", "block"], n="sum(weight)", y="sum(total)"
    )
    ranked_df = with_time_folds_and_position(train_rows(features_df, cutoff))
    blocks_df = ranked_df.selectExpr("*", "nvl(valid_fold + 1, 0) as block")
    expected_df = summarize(
        blocks_df, ["meter", "block"], n="count(*)", y="sum(meter_reading)"
    )
    assert_same_rows(
        collect_rows(actual_df.where("block <= 5")), collect_rows(expected_df)
    )
    assert rows_read.value == scans * features_df.count()


def test_duplicate_rows_can_be_aggregated_into_different_folds(spark):
    df = spark.range(83).selectExpr(
        "id % 3 div 2 as k", "id % 2 as t", "id % 5 div 3 as v"
    )
    aggregated_df = with_folds(
        df, ["k"], ["t", "v"], 5, by=["v"], n="count(*)", total="sum(t)"
    )
    ranked_df = with_ranked_folds(df, GroupOrder(["k"], ["t", "v"]), 5)
    keys = ["k", "v", "valid_fold"]
    assert_same_rows(
        collect_rows(summarize(aggregated_df, keys, n="sum(n)", total="sum(total)")),
        collect_rows(summarize(ranked_df, keys, n="count(*)", total="sum(t)")),
    )


@pytest.mark.parametrize("count", [0, 1000])
def test_observed_null_counts_are_correct_after_task_retries(spark, tmp_path, count):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of a task")

    def write(output_df):
        write_table(
            output_df.mapInArrow(fail_at_end_of_first_attempt, output_df.schema),
            str(tmp_path),
            ["meter"],
        )

    exprs = "int(id % 3) as meter", "nullif(id % 7, 0) as `a b`", "string(null) as c"
    df = spark.range(count, numPartitions=4).selectExpr(*exprs)
    columns = ["a b", "c"]
    overall_df = observe_null_counts(write, df, columns)
    assert_same_rows(collect_rows(overall_df), collect_rows(null_counts(df, columns)))
    by_meter_df = observe_null_counts(write, df, columns, "meter", [0, 1, 2]).where(
        "row_count > 0"
    )
    assert_same_rows(
        collect_rows(by_meter_df), collect_rows(null_counts(df, columns, ["meter"]))
    )


def test_scoring_features_are_rescanned_only_above_max_observed_meters(
    spark, odd_folder, tmp_path, monkeypatch
):
    def build_null_report():
        scoring_features = build_scoring_features(
            Inputs(spark, odd_folder), str(tmp_path)
        )
        return collect_rows(
            scoring_features.null_report(),
            "stage",
            "meter",
            "column_name",
            "null_count",
        )

    with monkeypatch.context() as patch:
        patch.delattr(MeterPartitionedTable, "read")
        observed_report = build_null_report()
    monkeypatch.setattr(feature_jobs, "MAX_OBSERVED_METERS", 1)
    assert_same_rows(observed_report, build_null_report())


def test_large_group_is_processed_in_sorted_batches(spark):
    def describe_batches(batches, most):
        for _, batch in zip(range(most), batches):
            assert batch.t.dropna().is_monotonic_increasing
            yield pd.DataFrame(
                {"k": batch.k[:1], "first": batch.t[:1], "rows": len(batch)}
            )

    key_expr = "case when id < 5000 then 1 when id < 5010 then 2 end as k"
    df = spark.range(5020).selectExpr(
        key_expr, "nullif(double(id * 7 % 5000), 4999) as t"
    )
    args = ["k"], ["t"], describe_batches, "k int, first double, rows int"
    with settings(
        spark, {ARROW_BATCH_SIZE_SETTING: 100, "spark.sql.shuffle.partitions": 1}
    ):
        all_batches, first_batches = (
            collect_rows(apply_to_group_batches(df, *args, most=n)) for n in (99, 1)
        )
    assert all_batches == [
        *((1, first, 100) for first in range(0, 5000, 100)),
        (2, 0, 10),
    ]
    assert first_batches == [(1, 0, 100), (2, 0, 10)]


def test_gap_fill_spans_batches_smaller_than_fill_limit(spark, odd_folder):
    with settings(spark, {ARROW_BATCH_SIZE_SETTING: 2}):
        rows = collect_rows(grouped_apply_in_batches(spark, odd_folder))
    assert_same_rows(
        rows, run_sql(odd_folder, load_statement("grouped_apply_in_batches"))[1]
    )


def test_observe_null_counts_does_not_project_a_column_per_counter(spark, capsys):
    def write(output_df):
        output_df.explain()
        output_df.collect()

    df = spark.range(9).selectExpr("int(id % 3) as meter", "nullif(id, 4) as v")
    counts_df = observe_null_counts(write, df, ["v"], "meter", [0, 1, 2])
    assert collect_rows(counts_df, "meter", "null_count") == [(0, 0), (1, 1), (2, 0)]
    assert "_common_expr" not in capsys.readouterr().out
