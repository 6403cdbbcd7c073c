"""Test that the Poisson model recovers known effects, preserves totals and predicts after reload."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from tests.support import timestamp_at
from wattloom.models.inputs import input_vector
from wattloom.models.poisson import example_deviance, fit_poisson
from wattloom.models.settings import PoissonSettings
from wattloom.models.store import ModelStore
from wattloom.models.training_set import TrainingSet
from wattloom.plans.model_inputs import NUMERIC_INPUTS
from wattloom.plans.sizes import SizeLimits
from wattloom.queries.models import poisson_forecast

CUTOFF = timestamp_at(500)
HIGH_PRECISION_SETTINGS = PoissonSettings(ridge=1e-9, tolerance=1e-7)
TRUE_MEAN_EXPR = (
    "20 * exp(0.1 * air_temperature) * if(site_id = 1, 4, 1) * if(age is null, 3, 1)"
)


def make_feature_rows(spark, reading_expr):
    overrides = {
        "air_temperature": "double(id * 7 % 11)",
        "age": "if(id % 5 = 0, null, int(id % 4))",
        "site_id": "id % 3",
        "primary_use": "if(id % 7 < 3, 'Office', null)",
        "square_feet_profile": "'big'",
        "ts": "timestamp_ntz '2016-01-01' + interval 1 hour * (id div 3)",
        "building_id": "1L",
        "meter": "0",
    }
    columns = dict.fromkeys(NUMERIC_INPUTS, "double(null)") | overrides
    df = spark.range(2000).withColumns(
        {name: F.expr(sql) for name, sql in columns.items()}
    )
    return df.withColumn("meter_reading", F.expr(f"double({reading_expr})"))


def fit_model(df, settings=HIGH_PRECISION_SETTINGS, last_block=1):
    return fit_poisson(
        TrainingSet.of(df, SizeLimits(), CUTOFF), 0, last_block, settings
    )


def predict_to_pandas(model, df):
    return model.predict(df).selectExpr("*", "preds[0] as p").orderBy("id").toPandas()


def reference_deviance(y, y_pred):
    return 2 * np.mean(y * np.log(np.where(y > 0, y, 1) / y_pred) - y + y_pred)


@pytest.fixture(scope="module")
def planted_model(spark):
    return fit_model(
        make_feature_rows(spark, f"if(id <= 1502, {TRUE_MEAN_EXPR}, 1e6)"), last_block=0
    )


def test_recovers_known_effects_without_future_label_leakage(spark, planted_model):
    scored_pdf = predict_to_pandas(
        planted_model, make_feature_rows(spark, TRUE_MEAN_EXPR)
    )
    assert planted_model.converged and planted_model.fitted_rows == 1503
    assert list(scored_pdf.p) == pytest.approx(list(scored_pdf.meter_reading), rel=1e-5)


def test_loaded_model_clips_inputs_and_handles_nulls_and_unseen_values(
    spark, planted_model, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    store.save({0: planted_model})
    loaded = store.load()[0]
    assert (
        loaded == planted_model and store.inputs(0).names == planted_model.inputs.names
    )

    def predict_with(**columns):
        overrides = {"site_id": "id % 9", "wind_speed": "3D"} | columns
        df = make_feature_rows(spark, "0").withColumns(
            {n: F.expr(sql) for n, sql in overrides.items()}
        )
        return list(predict_to_pandas(loaded, df).p)

    assert predict_with(air_temperature="1e300") == predict_with(air_temperature="10D")
    mean = loaded.ranges["air_temperature"].mean
    assert predict_with(air_temperature="double(null)") == predict_with(
        air_temperature=f"{mean}D"
    )


def test_fit_on_noisy_zero_inflated_data_satisfies_score_equations(spark):
    df = make_feature_rows(
        spark, f"if(id % 13 < 5, 0, {TRUE_MEAN_EXPR} * pmod(hash(id), 100) / 50)"
    )
    training = TrainingSet.of(df, SizeLimits(), CUTOFF)
    model = fit_poisson(training, 0, 1, HIGH_PRECISION_SETTINGS)
    pdf = predict_to_pandas(model, df)
    terms = [pdf.id >= 0, pdf.air_temperature, pdf.age.isna(), pdf.age.fillna(0)]
    terms += [pdf.primary_use.isna(), *(pdf.site_id == site for site in range(3))]
    for term in terms:
        assert (term * pdf.p).sum() == pytest.approx((term * pdf.meter_reading).sum())
    deviance_df = model.predict(training.examples).selectExpr(
        example_deviance("preds[0]")
    )
    assert training.examples.count() < len(pdf)
    assert deviance_df.first()[0] == pytest.approx(
        reference_deviance(pdf.meter_reading, pdf.p)
    )


@pytest.mark.parametrize("max_steps", [1, 50])
def test_fit_with_extreme_outlier_preserves_total_and_is_no_worse_than_mean(
    spark, max_steps
):
    df = make_feature_rows(spark, f"if(id = 77, 1e12, {TRUE_MEAN_EXPR})")
    model = fit_model(df, PoissonSettings(max_steps=max_steps))
    y, y_pred = predict_to_pandas(model, df)[["meter_reading", "p"]].to_numpy().T
    assert np.isfinite(y_pred).all() and y_pred.sum() == pytest.approx(y.sum())
    assert reference_deviance(y, y_pred) <= reference_deviance(y, y.mean())
    assert max_steps > 1 or not model.converged


@pytest.mark.parametrize(("count", "reading"), [(1, 7), (300, 7), (300, 0)])
def test_fit_on_constant_readings_predicts_that_constant(spark, count, reading):
    df = make_feature_rows(spark, reading)
    model = fit_model(df.where(f"id < {count}"), PoissonSettings())
    assert list(predict_to_pandas(model, df).p) == pytest.approx([reading] * 2000)


def test_settings_reject_zero_ridge():
    with pytest.raises(ValueError, match="must be positive"):
        replace(HIGH_PRECISION_SETTINGS, ridge=0)


def test_fit_matches_mllib_without_shuffling_examples(spark, monkeypatch):
    df = make_feature_rows(
        spark, f"if(id % 13 < 5, 0, {TRUE_MEAN_EXPR} * pmod(hash(id), 100) / 50)"
    )
    monkeypatch.delattr(TrainingSet, "dealt")
    model = fit_model(df, PoissonSettings(ridge=0.01, tolerance=1e-9))

    numeric_exprs = [model.ranges[name].scaled(name) for name in model.slopes]
    numeric_exprs += [f"double({name} is null)" for name in model.missing]
    label = F.expr(f"meter_reading / {model.baseline}D as label")
    regression = GeneralizedLinearRegression(family="poisson", regParam=0.01, tol=1e-9)
    features = input_vector(numeric_exprs, model.levels).alias("features")
    mllib_model = regression.fit(df.select(label, features))
    assert model.converged
    assert model.coefficients == pytest.approx(list(mllib_model.coefficients), abs=1e-8)
