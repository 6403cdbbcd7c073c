"""Wide tables write Parquet statistics only for columns used in data skipping."""

import pytest

from tests.support import timestamp_at
from tests.test_example_files import iter_column_chunks
from tests.test_poisson import CUTOFF, make_feature_rows
from wattloom.jobs.features import ScoringFeatures, TrainingFeatures
from wattloom.models.training_set import TrainingSet
from wattloom.operators.frames import small_frame
from wattloom.plans.sizes import SizeLimits


def get_columns_with_statistics(files):
    return {
        chunk["path_in_schema"]
        for chunk in iter_column_chunks(files)
        if chunk["is_stats_set"]
    }


def make_single_row_df(table):
    values = {
        "ts": timestamp_at(0),
        "primary_use": "Office",
        "square_feet_profile": None,
    }
    row = tuple(values.get(name, 1) for name in table.schema.names)
    return small_frame(table.spark, [row], table.schema)


def test_feature_tables_write_key_statistics_and_support_filters_on_any_column(
    spark, tmp_path
):
    training = TrainingFeatures(spark, str(tmp_path / "training")).table
    scoring = ScoringFeatures(spark, str(tmp_path / "scoring")).table
    training.replace(make_single_row_df(training))
    scoring.write(make_single_row_df(scoring))
    for df, extra_column in (training.read(), "meter_reading"), (
        scoring.read(),
        "row_id",
    ):
        assert get_columns_with_statistics(df.inputFiles()) == {
            "building_id",
            "ts",
            extra_column,
        }
        filtered_df = df.filter(
            "primary_use = 'Office' and age > 0 and square_feet_profile is null"
        )
        assert filtered_df.count() == 1


@pytest.mark.parametrize("folds", [0, 2])
def test_examples_are_stored_without_statistics(spark, folds):
    training = TrainingSet.of(
        make_feature_rows(spark, "7"), SizeLimits(), CUTOFF, folds
    )
    files = [file for file in training.examples.inputFiles() if "meter=" in file]
    assert files and not get_columns_with_statistics(files)
