"""Test that retraining reads the holdout from the training table once for all evaluated models."""

from types import SimpleNamespace

import pytest

from tests.test_poisson import (
    CUTOFF,
    HIGH_PRECISION_SETTINGS,
    TRUE_MEAN_EXPR,
    make_feature_rows,
)
from tests.test_single_scans import with_row_counter
from wattloom.jobs.promotion import retrain_models
from wattloom.models.store import ModelStore
from wattloom.models.training_set import TrainingSet
from wattloom.plans.sizes import SizeLimits


def test_evaluating_candidate_and_served_models_scans_table_once(spark, tmp_path):
    df = make_feature_rows(spark, TRUE_MEAN_EXPR).selectExpr("*", "25L as square_feet")
    limits = SizeLimits(0, 10, 20, 30, 40)
    training, (instrumented_df, rows_read) = TrainingSet.of(
        df, limits, CUTOFF
    ), with_row_counter(df)
    features_stub = SimpleNamespace(table=SimpleNamespace(read=lambda: instrumented_df))
    store = ModelStore(spark, str(tmp_path))
    [report] = retrain_models(
        features_stub, store, HIGH_PRECISION_SETTINGS, CUTOFF, training
    ).collect()
    assert rows_read.value == df.count()
    assert report.promoted and report.served_deviance == pytest.approx(0, abs=1e-6)
