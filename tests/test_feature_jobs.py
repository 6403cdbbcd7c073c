"""Tests for the feature jobs, using a dataset small enough to verify by hand."""

import pytest

from tests import odd_tables
from tests.support import assert_same_rows, timestamp_at, collect_rows
from wattloom.jobs.features import TrainingFeatures, build_scoring_features
from wattloom.plans.sizes import SizeLimits
from wattloom.queries.features import one_hot
from wattloom.sources.inputs import Inputs


def report(site_id, hour, temperature, wind_direction):
    return (
        site_id,
        timestamp_at(hour),
        temperature,
        None,
        None,
        None,
        None,
        wind_direction,
    )


WEATHER = [
    report(0, 0, None, 0),
    report(0, 1, 10, 90),
    report(0, 1, 10, 90),
    report(0, 3, 14, None),
    report(9, 0, 5, 180),
]
TABLES = {
    "buildings": [
        (1, 0, "School", 1000, 2000, 4),
        (2, 0, "Office", 3000),
        (3, 0, "Inn", 5000),
    ],
    "weather": WEATHER,
    "weather_scoring": WEATHER,
    "readings": [
        (1, 0, timestamp_at(0), 10),
        (1, 1, timestamp_at(0), 20),
        (1, 0, timestamp_at(2), 12),
        (1, 0, timestamp_at(3), 13),
        (2, 0, timestamp_at(1), 7),
        (2, 0, timestamp_at(1), 7),
    ],
    "requests": [
        (0, 1, 0, timestamp_at(1)),
        (1, 1, 0, timestamp_at(2)),
        (2, 1, 1, timestamp_at(2)),
    ],
    "reading_updates": [
        (1, 2, 0, timestamp_at(0), 6, timestamp_at(10)),
        (2, 2, 0, timestamp_at(1), None, timestamp_at(20)),
    ]
    + [(3, 1, 0, timestamp_at(0), 99, timestamp_at(10))],
}


@pytest.fixture
def inputs(spark, tmp_path):
    odd_tables.write(tmp_path, TABLES)
    return Inputs(spark, str(tmp_path))


def get_null_counts(features, condition):
    return dict(
        collect_rows(features.null_report().filter(condition), "stage", "null_count")
    )


def test_scoring_features_use_given_limits_and_fill_nulls_per_meter(inputs, tmp_path):
    limits = SizeLimits(0, 500, 2000, 4000, 8000)
    features = build_scoring_features(inputs, f"{tmp_path}/features", limits)
    assert features.size_limits() == limits
    assert features.table.meters() == [0, 1]
    assert_same_rows(
        collect_rows(
            features.table.read(), "row_id", "air_temperature", "square_feet_profile"
        ),
        [(0, 10, "medium"), (1, 10, "medium"), (2, None, None)],
    )
    stages = "merged", "attributes_filled", "weather_filled"
    for column, expected_counts in {
        "site_id": (1, 0, 0),
        "air_temperature": (1, 1, 0),
    }.items():
        null_counts = get_null_counts(
            features, f"meter = 0 and column_name = '{column}'"
        )
        assert null_counts == dict(zip(stages, expected_counts))


def test_requests_are_one_hot_encoded_with_training_categories(spark, inputs, tmp_path):
    encoded_df = one_hot(spark, str(tmp_path))
    use_columns = ["primary_use_Office", "primary_use_School"]
    sizes = ["big", "nan"]
    one_hot_columns = [
        "site_id_0",
        *use_columns,
        *(f"square_feet_profile_{size}" for size in sizes),
    ]
    assert encoded_df.columns[5:] == one_hot_columns
    expected = [(0, 1, 0, 1, 1, 0), (1, 1, 0, 1, 1, 0), (2, 0, 0, 0, 0, 1)]
    assert_same_rows(collect_rows(encoded_df, "row_id", *one_hot_columns), expected)
