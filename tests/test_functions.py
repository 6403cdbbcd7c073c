"""Tests for column functions against hand-computed results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, timestamp_at, collect_rows
from wattloom.functions.clock import epoch_hour, hours_between, is_on_the_hour
from wattloom.functions.csv_text import split_fields
from wattloom.functions.cyclical import cosine, sine
from wattloom.functions.ensemble import SUMMARY_COLUMNS
from wattloom.functions.literals import aggregate_to_literal
from wattloom.functions.sql import string_literal
from wattloom.operators.frames import small_frame
from wattloom.plans.accuracy import error_by_meter, with_ensemble_summary
from wattloom.plans.encoding import Encoding, level_counts
from wattloom.plans.model_inputs import with_dataset
from wattloom.plans.sizes import SizeLimits


def evaluate_expression(spark, column_definition, values, expression):
    df = small_frame(spark, [(value,) for value in values], column_definition)
    return [value for (value,) in collect_rows(df, expression)]


@pytest.mark.parametrize(
    ("members", "summary"),
    [
        ([3, 1, 10, 2, 4], (1, 3, 10, 4)),
        (range(1, 21), (1.41, 10.5, 19.59, 10.5)),
        ([7], (7, 7, 7, 7)),
        ([], (None, None, None, None)),
    ],
)
def test_ensemble_summary(spark, members, summary):
    df = small_frame(spark, [(list(members),)], "preds array<double>")
    assert_same_rows(
        collect_rows(with_ensemble_summary(df), *SUMMARY_COLUMNS), [summary]
    )


def test_error_skips_rows_with_undefined_log_or_missing_prediction(spark):
    actual_rows = [(0, 0, 0), (1, 0, 1), (2, 0, 3), (3, 0, 5), (4, 1, 2)]
    actual_df = small_frame(
        spark, actual_rows, "id int, meter int, meter_reading double"
    )
    predicted_df = small_frame(
        spark, [(3, -1), (2, 1), (1, 3), (0, 0)], "id int, prediction double"
    )
    rmsle = 0.5659523030068885
    expected = [(0, 3, 1, rmsle, rmsle), (1, 0, 1, None, rmsle)]
    assert_same_rows(
        collect_rows(error_by_meter(actual_df, predicted_df, ["id"])), expected
    )


def test_cyclical_encoding_wraps_at_full_period(spark):
    assert (
        str(evaluate_expression(spark, "hour int", [0, 23, None], sine("hour", 23)))
        == "[0.0, 0.0, None]"
    )
    assert evaluate_expression(spark, "month int", [1, 6, 12], cosine("month", 12)) == [
        0.866025,
        -1,
        1,
    ]


def test_size_classes_exclude_upper_bound(spark):
    def classify_sizes(expression):
        return evaluate_expression(spark, "square_feet bigint", range(7), expression)

    limits = SizeLimits(1, 2, 3, 4, 5)
    assert classify_sizes(limits.classify()) == [
        None,
        "small",
        "medium",
        "big",
        "huge",
        None,
        None,
    ]
    assert classify_sizes(limits.classify(include_max=True))[4:] == [
        "huge",
        "huge",
        None,
    ]
    assert classify_sizes(SizeLimits().classify()) == [None] * 7


def test_train_split_includes_cutoff_and_excludes_null_timestamps(spark):
    df = small_frame(
        spark, [(timestamp_at(0),), (timestamp_at(1e-9),), (None,)], "ts timestamp_ntz"
    )
    assert collect_rows(with_dataset(df, timestamp_at(0)), "dataset") == [
        ("train",),
        ("test",),
        ("test",),
    ]


def test_unseen_level_or_meter_sets_no_indicator(spark):
    def make_df(*rows):
        schema = (
            "meter int, site_id bigint, primary_use string, square_feet_profile string"
        )
        return small_frame(spark, rows, schema)

    train_df = make_df((0, 2, "a", "big"), (0, 10, "b", "big"), (0, 2, None, "big"))
    encoding = Encoding.from_counts(level_counts(train_df))
    requests_df = make_df((0, 10, "nan", "big"), (0, 2, "c", None), (1, 2, "a", "big"))
    assert collect_rows(
        requests_df, encoding.indicators(), encoding.unseen_columns()
    ) == [
        ([1, 0, 0, 0, 1, 1], []),
        ([0, 1, 0, 0, 0, 0], ["primary_use", "square_feet_profile"]),
        ([], ["site_id", "primary_use", "square_feet_profile"]),
    ]


def test_timestamp_functions_ignore_daylight_saving(spark):
    before_gap = datetime(2016, 10, 15, 23)
    in_gap = datetime(2016, 10, 16, 0, 0, 0, 36)
    df = small_frame(spark, [(before_gap, in_gap)], "a timestamp_ntz, b timestamp_ntz")
    hour_diffs = hours_between("a", "b"), epoch_hour("b") - epoch_hour("a")
    assert collect_rows(df, *hour_diffs) == [(pytest.approx(1.00000001, abs=1e-12), 1)]
    assert collect_rows(df, is_on_the_hour("a"), is_on_the_hour("b")) == [(True, False)]
    assert collect_rows(df, aggregate_to_literal(df, F.max("b"))) == [(in_gap,)]


def test_fields_are_unquoted_but_not_trimmed(spark):
    lines = ['a, b ,"c,""d""",', "", '"a', 'a"b', '"a"b']
    expected = [["a", " b ", 'c,"d"', ""], [""], None, None, None]
    assert (
        evaluate_expression(spark, "line string", lines, split_fields("line"))
        == expected
    )


def test_string_literal_round_trips_special_characters(spark):
    text = 'it\'s \\d "x" ${java:version} \\% \n 温室'
    assert collect_rows(spark.range(1), F.expr(string_literal(text))) == [(text,)]
