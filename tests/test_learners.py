"""Tests for the learners on synthetic data with known signals, and for the model store."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, timestamp_at, collect_rows
from wattloom.models.evaluation import error_curve, fit_report
from wattloom.models.fitting import fit_final_models, fit_models, fold_fits
from wattloom.models.inputs import InputSpec
from wattloom.models.poisson_factors import FACTORS, fit_cells
from wattloom.models.scoring import score
from wattloom.models.settings import BoostingSettings
from wattloom.models.store import ModelStore
from wattloom.models.training_set import TrainingSet
from wattloom.operators.frames import small_frame
from wattloom.plans.model_inputs import NUMERIC_INPUTS
from wattloom.plans.sizes import SizeLimits
from wattloom.queries.consumption import poisson_regression

CUTOFF = timestamp_at(1200)
SMALL_TREE_PARAMS = {"max_leaves": 8, "min_leaf_rows": 20, "learning_rate": 0.6}
STUMP_SETTINGS = BoostingSettings(max_leaves=2, min_leaf_rows=1, input_share=1.0)


@pytest.fixture(scope="module")
def features(spark):
    """Build rows whose reading rises with temperature and is higher for site 1 and age 3 or null."""
    overrides = {
        "air_temperature": "double(id * 7 % 11)",
        "age": "if(id % 5 = 0, null, int(id % 4))",
        "site_id": "id % 3",
        "primary_use": "if(id % 2 = 0, 'Office', null)",
        "square_feet_profile": "'big'",
        "ts": "timestamp_ntz '2016-01-01' + interval 1 hour * id",
        "building_id": "1L",
        "meter": "0",
    }
    columns = dict.fromkeys(NUMERIC_INPUTS, "double(null)") | overrides
    df = spark.range(1500).withColumns(
        {name: F.expr(sql) for name, sql in columns.items()}
    )
    signal = "(5 + air_temperature) * if(site_id = 1, 4, 1) * if(age is null or age = 3, 3, 1)"
    return df.withColumn(
        "meter_reading", F.expr(f"{signal} + pmod(hash(id), 100) / 50")
    )


@pytest.fixture
def learner():
    return BoostingSettings(rounds=3, **SMALL_TREE_PARAMS)


def train_final_models(features, settings):
    return fit_final_models(TrainingSet.of(features, SizeLimits(), CUTOFF), settings)


def predictions(features, models):
    return collect_rows(score(features, models).orderBy("id"), "id", "preds")


def test_holdout_error_beats_constant_baseline(features, learner):
    curve_df = error_curve(TrainingSet.of(features, SizeLimits(), CUTOFF), learner)
    first, *_, last = curve_df.orderBy("rounds").collect()
    assert last.rounds == learner.rounds
    assert last.holdout_rmsle < min(first.holdout_rmsle, 0.5 * last.constant_rmsle)


def test_future_labels_do_not_leak_into_fold_models(features, learner):
    def get_fold_predictions(df):
        training = TrainingSet.of(df, SizeLimits(), CUTOFF, folds=2)
        models = fit_models(training, fold_fits(training, replace(learner, rounds=1)))
        return np.array([preds for _, preds in predictions(features, models)]).T

    # The first fold trains on 401 of the 1201 rows up to the cutoff.
    altered_df = features.withColumn(
        "meter_reading", F.expr("if(id > 400, 1e6, meter_reading)")
    )
    (first, second), (altered_first, altered_second) = map(
        get_fold_predictions, (features, altered_df)
    )
    assert altered_first == pytest.approx(first)
    assert altered_second.min() > second.max()


def test_reloaded_model_scores_edge_cases_identically(
    spark, features, learner, tmp_path
):
    models = train_final_models(features, replace(learner, rounds=2))
    store = ModelStore(spark, str(tmp_path))
    store.save(train_final_models(features, replace(learner, rounds=1)))
    store.save(models)
    unseen_values = {
        "site_id": F.expr("id % 7"),
        "air_temperature": F.expr("nullif(id, 9)"),
    }
    edge_case_df = features.withColumns(unseen_values)
    reordered_df = edge_case_df.select(*sorted(edge_case_df.columns))
    assert predictions(reordered_df, store.load()) == predictions(edge_case_df, models)
    ranked_features = sorted(
        zip(models[0].importances(spark), models[0].inputs.names), reverse=True
    )
    assert {"site_id_1", "age"} <= {name for _, name in ranked_features[:3]}

    with pytest.raises(LookupError, match="no model for meter 2"):
        store.load([0, 2])
    with pytest.raises(LookupError, match=r"no model for the meters \[2\]"):
        score(features.withColumn("meter", F.lit(2)), models)


@pytest.mark.parametrize("rows", [1, 30])
def test_too_few_rows_to_split_yields_constant_model(features, learner, rows):
    zeros_df = features.limit(rows).withColumn("meter_reading", F.lit(0.0))
    training = TrainingSet.of(zeros_df, SizeLimits())
    models = fit_final_models(training, replace(learner, rounds=2))
    assert sum(models[0].importances(features.sparkSession)) == 0
    assert_same_rows(
        collect_rows(fit_report(training, models), "row_count", "rmsle"), [(rows, 0.0)]
    )


def test_tree_respects_max_leaves_and_min_leaf_rows(features, learner):
    models = train_final_models(features, replace(learner, rounds=1, min_leaf_rows=170))
    leaves = score(features, models).groupBy("preds").count().collect()
    assert 2 < len(leaves) <= learner.max_leaves
    assert min(leaf["count"] for leaf in leaves) >= 170


def make_binary_feature_rows(features, label_expr):
    """Build rows where ln(1 + reading) is `label_expr` over balanced binary features a and b."""
    df = features.where("id < 400").selectExpr("*", "id % 2 as a", "id div 2 % 2 as b")
    columns = {"air_temperature": "double(a)", "wind_speed": "double(b)", "age": "0"}
    columns |= {
        "site_id": "0L",
        "primary_use": "'Office'",
        "meter_reading": f"expm1({label_expr})",
    }
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def fit_and_measure_mse(df, rounds, **overrides):
    """Fit `rounds` decision stumps and return the model and the log-scale MSE of its predictions."""
    models = train_final_models(df, replace(STUMP_SETTINGS, rounds=rounds, **overrides))
    mse = F.expr("avg(pow(log1p(preds[0]) - log1p(meter_reading), 2))")
    return models[0], score(df, models).agg(mse).first()[0]


def test_learning_rate_scales_update_and_importances_match_loss_reduction(
    spark, features
):
    df = make_binary_feature_rows(features, "3 * a + 2 * b")
    (_, round1_mse), (model, round2_mse) = (
        fit_and_measure_mse(df, rounds) for rounds in (1, 2)
    )
    assert (round1_mse, round2_mse) == pytest.approx((1, (1 - 0.2) ** 2))
    gains = np.array([3.25 - round1_mse, round1_mse - round2_mse])
    importances = dict(zip(model.inputs.names, model.importances(spark)))
    assert [importances["air_temperature"], importances["wind_speed"]] == pytest.approx(
        gains / gains.sum()
    )


def test_error_curve_uses_predictions_clipped_at_zero(features):
    # With a learning rate of 1, two stumps give ln(1 + prediction) = -1 when both features are 0.
    df = make_binary_feature_rows(features, "4 * a * b")
    settings = replace(STUMP_SETTINGS, rounds=2, learning_rate=1.0)
    curve_df = error_curve(TrainingSet.of(df, SizeLimits(), CUTOFF), settings).orderBy(
        "rounds"
    )
    assert [row.train_rmsle**2 for row in curve_df.collect()] == pytest.approx(
        [2, 0.75]
    )
    assert fit_and_measure_mse(df, 2, learning_rate=1.0)[1] == pytest.approx(0.75)


def test_store_serves_models_from_latest_complete_manifest(
    spark, features, learner, tmp_path
):
    first, second = (
        train_final_models(features, replace(learner, rounds=n))[0] for n in (1, 2)
    )
    store = ModelStore(spark, str(tmp_path))
    store.save({0: first, 1: first})
    # Simulate an interrupted write, which leaves an empty manifest.
    (tmp_path / "serving" / "00000002.json").touch()
    store.promote({1: second})
    assert {meter: model.tree_count for meter, model in store.load().items()} == {
        0: 1,
        1: 2,
    }
    store.save({0: second})
    assert list(store.serving()) == [0]
    with pytest.raises(LookupError, match="no model for meter 1"):
        store.load([0, 1])


@pytest.mark.parametrize(
    "faulty", [{"rounds": 0}, {"learning_rate": 1.5}, {"input_share": 0}]
)
def test_rejects_invalid_settings(faulty):
    with pytest.raises(ValueError):
        BoostingSettings(**faulty)


def test_factor_model_recovers_products_despite_confounding_and_zeros(spark):
    product_rows = [(0, a, b, 3, a * b) for a in (0, 1, 1000) for b in (2, 5)]
    confounded_rows = [(0, 7, 7, 1, 0.001)]
    # These marginal totals are matched only in the limit, as the first cell's mean goes to zero.
    boundary_rows = [(1, 1, 1, 4, 0), (1, 1, 2, 4, 5), (1, 2, 1, 4, 9)]
    schema = "meter int, a int, b int, row_count bigint, observed_mean double"
    observed_df = small_frame(
        spark, product_rows + confounded_rows + boundary_rows, schema
    )
    cells = fit_cells(observed_df, ["a", "b"]).toPandas()
    assert list(cells.fitted_mean) == pytest.approx(list(cells.observed_mean), abs=1e-7)


@pytest.mark.parametrize("folder", ["sample_folder", "odd_folder"])
def test_factor_model_is_multiplicative_and_matches_marginals(spark, request, folder):
    fitted_pdf = poisson_regression(spark, request.getfixturevalue(folder)).toPandas()
    for _, cells in fitted_pdf.groupby("meter"):
        design = np.array(
            [cells[f] == v for f in FACTORS for v in cells[f].unique()], float
        )
        observed = design @ (cells.row_count * cells.observed_mean)
        assert design @ (cells.row_count * cells.fitted_mean) == pytest.approx(
            observed, rel=1e-7
        )
        is_positive = (cells.fitted_mean > 0).to_numpy()
        log_means = np.log(cells.fitted_mean[is_positive].to_numpy())
        design_rows = design.T[is_positive]
        assert design_rows @ np.linalg.lstsq(design_rows, log_means)[
            0
        ] == pytest.approx(log_means, abs=1e-8)


def test_factor_model_matches_marginals_with_high_cardinality(spark):
    cells_df = spark.range(4 * 2000 * 6).selectExpr(
        "int(id % 4) as meter",
        "id div 4 % 2000 as site_id",
        "pmod(hash(id % 16000), 15) as primary_use",
        "id div 16000 as hour",
        "1 + id % 7 as row_count",
        "exp(pmod(hash(id, 1), 600) / 100) as observed_mean",
    )
    fitted_pdf = fit_cells(cells_df, FACTORS).toPandas()
    totals = fitted_pdf[["observed_mean", "fitted_mean"]].mul(
        fitted_pdf.row_count, axis=0
    )
    for factor in FACTORS:
        marginals = totals.groupby([fitted_pdf.meter, fitted_pdf[factor]]).sum()
        assert list(marginals.fitted_mean) == pytest.approx(
            list(marginals.observed_mean), rel=1e-7
        )


def test_small_models_match_mllib_without_assembling_vectors(
    features, learner, monkeypatch
):
    training = TrainingSet.of(features, SizeLimits(), CUTOFF, folds=2)
    model = fit_models(training, fold_fits(training, learner))[0]
    # Half-integer values fall exactly on the split thresholds between training temperatures.
    edge_cases = {
        "site_id": "id % 7",
        "air_temperature": "nullif(id % 23, 9) / 2",
        "fold": "id % 3",
    }
    df = features.withColumns({name: F.expr(sql) for name, sql in edge_cases.items()})

    def collect_predictions():
        return collect_rows(
            model.predict(df).union(model.predict(df, "fold")), "id", "preds"
        )

    with monkeypatch.context() as patch:
        patch.delattr(InputSpec, "with_vector")
        columnar_predictions = collect_predictions()
        assert model.losses(training.examples).count() == learner.rounds
    monkeypatch.setattr("wattloom.models.model.MAX_COLUMNAR_NODES", 0)
    assert_same_rows(columnar_predictions, collect_predictions())
