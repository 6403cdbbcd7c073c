"""Test the DataFrame operators against brute-force references, with and without group slicing."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import HealthCheck, Phase, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows, settings
from wattloom.operators.duplicates import (
    flag_duplicates,
    latest_per_key,
    subtract_distinct,
)
from wattloom.operators.fills import fill_nulls_in_order, fill_unique
from wattloom.operators.folds import with_folds, with_ranked_folds
from wattloom.operators.frames import collect_bounded, small_frame
from wattloom.operators.grouped import apply_to_groups
from wattloom.operators.indicators import fit_levels, with_indicator_columns
from wattloom.operators.ordering import GroupOrder
from wattloom.operators.profile import describe
from wattloom.operators.quantiles import overall_quantiles
from wattloom.operators.runs import value_runs

few_examples = hypothesis_settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def groups_strategy(values):
    return st.lists(st.lists(values, min_size=3, max_size=40), min_size=1, max_size=3)


def to_indexed_rows(groups):
    return [(k, t, v) for k, values in enumerate(groups) for t, v in enumerate(values)]


def reference_forward_fill(values):
    last = None
    return [last := last if value is None else value for value in values]


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["whole", "sliced"])
def session(request, spark):
    with settings(spark, request.param):
        yield spark


@few_examples
@given(groups=groups_strategy(st.none() | st.none() | st.integers(0, 9)))
def test_forward_and_backward_fills_match_reference(session, groups):
    df = small_frame(session, to_indexed_rows(groups), "k int, t int, v int")
    df = df.selectExpr("*", "v as `a b`")
    order = GroupOrder.balanced(df, ["k"], ["t"])
    filled_df = fill_nulls_in_order(
        df, order, forward=["v"], both_ways=["a b"]
    ).orderBy("k", "t")
    forward = [reference_forward_fill(values) for values in groups]
    bidirectional = [reference_forward_fill(values[::-1])[::-1] for values in forward]
    assert collect_rows(filled_df, "v", "a b") == list(
        zip(sum(forward, []), sum(bidirectional, []))
    )

    backfilled_df = fill_nulls_in_order(df, order.reversed(), ["v"])
    expected = to_indexed_rows(
        [reference_forward_fill(values[::-1])[::-1] for values in groups]
    )
    assert_same_rows(collect_rows(backfilled_df, "k", "t", "v"), expected)


@few_examples
@given(groups=groups_strategy(st.sampled_from([1, 1, 1, 2])))
def test_value_runs_match_reference(session, groups):
    rows = to_indexed_rows(groups)
    df = small_frame(session, rows, "k int, t int, v int")
    runs_df = value_runs(
        df, GroupOrder.balanced(df, ["k"], ["t"]), "v", F.expr("run_rows > 1")
    )
    all_runs = [list(run) for _, run in groupby(rows, key=lambda row: (row[0], row[2]))]
    expected = [
        (r[0][0], r[0][1], r[-1][1], r[0][2], len(r)) for r in all_runs if len(r) > 1
    ]
    assert_same_rows(collect_rows(runs_df), expected)


@few_examples
@given(histogram=st.dictionaries(st.integers(-50, 50), st.integers(1, 5), min_size=3))
def test_quantile_interpolation_matches_numpy(session, histogram):
    df = small_frame(session, list(histogram.items()), "value bigint, frequency bigint")
    probabilities = {"low": 0.0, "third": 0.3, "half": 0.5, "high": 1.0}
    values = list(Counter(histogram).elements())
    expected = {name: np.quantile(values, p) for name, p in probabilities.items()}
    assert overall_quantiles(df, probabilities) == pytest.approx(expected)


def test_describe_is_exact_for_large_values_with_low_variance(session):
    rows = [(1e15 + value, 0.1, None) for value in (1, 2, 3, 4)]
    df = small_frame(session, rows, "large double, flat double, unknown int")
    stats = {row.column_name: row for row in describe(df, df.columns).collect()}
    large = stats["large"]
    assert [value - 1e15 for value in (large.q1, large.median, large.q3)] == [
        1.75,
        2.5,
        3.25,
    ]
    assert large.stddev == pytest.approx(np.std([1, 2, 3, 4], ddof=1))
    assert stats["flat"].stddev == 0
    assert tuple(stats["unknown"]) == ("unknown", 0, *[None] * 7)


def test_validation_folds_are_equal_sized_trailing_blocks(session):
    df = session.range(14).selectExpr("0 as k", "id * 7 % 14 as t")
    folds_df = with_ranked_folds(df, GroupOrder.balanced(df, ["k"], ["t"]), 5)
    expected = [None] * 4 + [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    assert collect_rows(folds_df.orderBy("t"), "position", "valid_fold") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("times", [1, 4, 100])
def test_sort_free_folds_match_ranked_folds_including_timestamp_ties(session, times):
    df = session.range(83).selectExpr(
        "id % 3 div 2 as k", f"id % {times} as t", "id % 5 as v"
    )
    ranked_df = with_ranked_folds(df, GroupOrder(["k"], ["t", "v"]), 5).drop("position")
    assert_same_rows(
        collect_rows(with_folds(df, ["k"], ["t", "v"], 5)), collect_rows(ranked_df)
    )


def test_too_few_rows_for_folds_raises_even_on_count(spark):
    df = spark.range(11).selectExpr("id % 2 as k", "id as t")
    with pytest.raises(Exception, match="too few rows for 5 folds"):
        with_ranked_folds(df, GroupOrder(["k"], ["t"]), 5).count()


def test_fill_unique_skips_groups_with_conflicting_values(spark):
    rows = [(1, "a"), (1, None), (2, "a"), (2, "A"), (2, None), (3, None)]
    filled_df = fill_unique(small_frame(spark, rows, "k int, v string"), ["k"], ["v"])
    conflicts = [(2, value, ["v"]) for value in ("a", "A", None)]
    assert_same_rows(
        collect_rows(filled_df), [(1, "a", []), (1, "a", []), *conflicts, (3, None, [])]
    )


def test_heavily_duplicated_key_gets_consecutive_occurrence_numbers(session):
    df = session.range(25_003).selectExpr("1 as k", "if(id < 2, id, null) as v")
    flagged_pdf = flag_duplicates(df, ["k"]).toPandas().sort_values("occurrence")
    assert flagged_pdf["occurrence"].tolist() == list(range(1, 25_004))
    assert flagged_pdf["exact_copy"].tolist() == [False] * 3 + [True] * 25_000
    assert flagged_pdf["conflicting"].all()


def test_indicator_columns_match_fitted_levels(spark):
    levels = fit_levels(
        small_frame(spark, [("b.",), ("a",), (None,)], "v string"), ["v"]
    )
    scoring_df = small_frame(spark, [("a",), ("c",), (None,)], "v string")
    encoded_df = with_indicator_columns(scoring_df, levels)
    assert encoded_df.columns == ["v", "v_a", "v_b.", "v_nan"]
    assert collect_rows(encoded_df) == [("a", 1, 0, 0), ("c", 0, 0, 0), (None, 0, 0, 1)]


def test_latest_per_key_preserves_null_in_latest_record(spark):
    df = small_frame(
        spark, [(1, 5.0, 1), (1, None, 2), (2, 3.0, 1)], "k int, v double, n int"
    )
    assert_same_rows(
        collect_rows(latest_per_key(df, ["k"], ["n"])), [(1, None, 2), (2, 3.0, 1)]
    )


def test_subtract_distinct_is_null_safe(spark):
    df = small_frame(spark, [(1, None), (2, None), (2, None), (1, 1)], "k int, v int")
    existing_df = small_frame(spark, [(1, None), (3, 3)], "k int, v int")
    assert_same_rows(
        collect_rows(subtract_distinct(df, existing_df)), [(2, None), (1, 1)]
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


@pytest.mark.parametrize("batch_rows", [1, 4, 10_000])
def test_apply_to_groups_calls_udf_once_per_complete_group(spark, batch_rows):
    def sum_if_enough_rows(group, min_rows):
        totals = group.head(1).assign(v=group["v"].sum() + group.index[0])
        return totals if len(group) >= min_rows else totals.head(0)

    rows = [
        (2**60 + k, name, 1)
        for k in range(12)
        for name in ("a", "b", None)
        for _ in range(k)
    ]
    df = small_frame(spark, rows, "k bigint, name string, v bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        totals = apply_to_groups(
            df, ["k", "name"], sum_if_enough_rows, df.schema, min_rows=3
        )
        expected = [(2**60 + k, name, k) for k in range(3, 12) for name in "ab"]
        assert_same_rows(collect_rows(totals), expected)


def test_apply_to_groups_preserves_bigint_precision_when_other_groups_have_nulls(spark):
    rows = [(k, None if k % 2 else 2**53 + 1) for k in range(40)]
    df = small_frame(spark, rows, "k int, v bigint")
    assert (
        sorted(collect_rows(apply_to_groups(df, ["k"], lambda group: group, df.schema)))
        == rows
    )


def test_indicator_columns_avoid_case_insensitive_name_collisions(spark, tmp_path):
    df = small_frame(spark, [("A",), ("a",), ("a_2",)], "v string")
    with_indicator_columns(df, fit_levels(df, ["v"])).write.parquet(f"{tmp_path}/wide")
    stored_df = spark.read.parquet(f"{tmp_path}/wide")
    assert stored_df.columns == ["v", "v_A", "v_a_3", "v_a_2"]
    assert sorted(collect_rows(stored_df)) == [
        ("A", 1, 0, 0),
        ("a", 0, 1, 0),
        ("a_2", 0, 0, 1),
    ]


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_shared_arrow_batches_preserve_per_group_dtypes(spark, capsys, batch_rows):
    def describe_group(group):
        return (
            group[["k"]]
            .head(1)
            .assign(seen=f"{group.dtypes.to_dict()} {list(group.index)}")
        )

    columns = (
        "id div 4 as k",
        "nullif(id % 9, 0) as n",
        "if(id % 7 = 0, null, true) as flag",
    )
    df = spark.range(80).selectExpr(*columns)
    schema = "k bigint, seen string"
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual_df = apply_to_groups(df, ["k"], describe_group, schema)
        expected_df = df.groupBy("k").applyInPandas(describe_group, schema)
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    actual_df.explain()
    assert "FlatMapGroupsInPandas" not in capsys.readouterr().out
