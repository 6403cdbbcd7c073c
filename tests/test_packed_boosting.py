"""Test that packed boosting, which fits large meters without feature vectors, matches MLlib."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from tests.support import settings
from tests.test_poisson import CUTOFF, TRUE_MEAN_EXPR, make_feature_rows
from wattloom.models import boosting, fitting
from wattloom.models.fitting import Fit, fit_final_models, fit_models
from wattloom.models.settings import BoostingSettings
from wattloom.models.store import ModelStore
from wattloom.models.training_set import TrainingSet
from wattloom.plans.sizes import SizeLimits

SMALL_MODEL_SETTINGS = BoostingSettings(rounds=3, max_leaves=8, min_leaf_rows=60)


@pytest.fixture(scope="module")
def rows(spark):
    """Return features where wind_speed has more distinct values than bins and is one-third null."""
    noisy_df = make_feature_rows(
        spark, f"{TRUE_MEAN_EXPR} * (1 + id % 97 / 30) + pmod(hash(id), 100)"
    )
    wind_expr = "if(pmod(hash(id, 1), 3) = 0, null, id % 97 + 1D) as wind_speed"
    return noisy_df.selectExpr("* except (wind_speed)", wind_expr)


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet.of(rows, SizeLimits(), CUTOFF)


def force_packed_boosting(monkeypatch):
    monkeypatch.setattr(fitting, "MAX_VECTOR_PARTITIONS", 0)
    monkeypatch.setattr(GBTRegressor, "fit", None)


def preds(model, rows):
    return np.array([row.preds for row in model.predict(rows).orderBy("id").collect()])


def test_packed_fits_match_mllib_after_save_and_load(
    spark, rows, training, tmp_path, monkeypatch
):
    all_features = replace(SMALL_MODEL_SETTINGS, input_share=1.0)
    fits = [
        Fit(1, all_features),
        Fit(0, all_features),
        Fit(0, replace(all_features, max_leaves=2)),
    ]
    expected = fit_models(training, fits)[0]
    force_packed_boosting(monkeypatch)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    store = ModelStore(spark, str(tmp_path))
    store.save(fit_models(training, fits))
    actual = store.load()[0]
    assert preds(actual, rows) == pytest.approx(preds(expected, rows), rel=1e-9)
    assert actual.importances(spark) == pytest.approx(
        expected.importances(spark), rel=1e-9
    )


def test_packed_fit_is_independent_of_partitioning_and_batch_size(
    spark, rows, training, monkeypatch
):
    force_packed_boosting(monkeypatch)
    expected = fit_final_models(training, SMALL_MODEL_SETTINGS)[0]
    repartitioned = replace(training, examples=training.examples.repartition(5))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        actual = fit_final_models(repartitioned, SMALL_MODEL_SETTINGS)[0]
    assert preds(actual, rows) == pytest.approx(preds(expected, rows), rel=1e-9)


@pytest.mark.parametrize("limit", [{"min_leaf_rows": 1001}, {"max_leaves": 1}])
def test_packed_fit_predicts_mean_when_no_split_is_allowed(
    rows, training, monkeypatch, limit
):
    force_packed_boosting(monkeypatch)
    model = fit_final_models(training, replace(SMALL_MODEL_SETTINGS, **limit))[0]
    [[mean]] = rows.selectExpr("expm1(avg(log1p(meter_reading)))").collect()
    assert preds(model, rows) == pytest.approx(mean)
