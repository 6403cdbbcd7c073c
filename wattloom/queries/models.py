"""Queries for model training, evaluation and scoring.

These queries demonstrate the workflow, so they train only a few trees by default.
Pass `BoostingSettings()`, or `--rounds` on the command line, for the production models.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from wattloom.concurrency import map_concurrently, run_concurrently
from wattloom.functions.ensemble import SUMMARY_COLUMNS
from wattloom.jobs import exports
from wattloom.jobs.features import (
    ScoringFeatures,
    build_scoring_features,
    build_training_features,
)
from wattloom.jobs.forecast import StoredForecast, forecast_all, forecast_meter
from wattloom.jobs.full_run import FullRun
from wattloom.jobs.poisson import forecast_with_poisson
from wattloom.jobs.poisson_validation import holdout_report, validate_poisson_models
from wattloom.jobs.promotion import retrain_models
from wattloom.jobs.training import TrainedModels, train_models
from wattloom.models import evaluation
from wattloom.models.fitting import fit_final_models, fit_models, fold_fits
from wattloom.models.learners import models_to_cutoff
from wattloom.models.ledger import TrainingPaused
from wattloom.models.model import Models
from wattloom.models.scoring import compare_models, score, score_holdout
from wattloom.models.settings import BoostingSettings, ModelSettings, PoissonSettings
from wattloom.models.store import ModelStore
from wattloom.models.training_set import TrainingSet
from wattloom.operators.frames import union_labelled
from wattloom.operators.joins import lookup
from wattloom.plans.accuracy import error_by_segment
from wattloom.plans.features import scoring_features, training_table
from wattloom.plans.model_inputs import DEFAULT_FOLDS, holdout_rows
from wattloom.plans.sizes import SizeLimits
from wattloom.schema import FORECAST_INPUTS, READING_COLUMNS, build_schema
from wattloom.sources.csv_files import write_csv
from wattloom.sources.inputs import Inputs
from wattloom.sources.workspace import materialize, scratch_path

PREVIEW = BoostingSettings(rounds=5)
EARLIER_CUTOFF = datetime(2016, 10, 17)


def training_job(
    spark: SparkSession, folder: str, settings: BoostingSettings = PREVIEW
) -> DataFrame:
    """Run the training job and report each meter's fold and holdout errors."""
    features = build_training_features(
        Inputs(spark, folder), scratch_path(spark, "features")
    )
    return train_models(features, scratch_path(spark, "models"), settings).report()


def poisson_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job with the Poisson objective, adding the holdout deviance and total."""
    features = build_training_features(
        Inputs(spark, folder), scratch_path(spark, "features")
    )
    trained = train_models(features, scratch_path(spark, "models"), PoissonSettings())
    holdout_df = holdout_report(trained.holdout.read()).drop(
        "holdout_rows", "holdout_rmsle"
    )
    return trained.report().join(holdout_df, "meter", "left")


def resume_training(
    spark: SparkSession,
    folder: str,
    settings: ModelSettings = PREVIEW,
    stop_after: int = 4,
) -> DataFrame:
    """Pause a training job after `stop_after` fits, resume it and report every fit."""
    features = build_training_features(
        Inputs(spark, folder), scratch_path(spark, "features")
    )
    trained = _create_scratch_model_folder(spark)
    with suppress(TrainingPaused):
        train_models(features, trained.path, settings, max_fits=stop_after)
    paused_df = trained.fits.progress().selectExpr(
        "meter", "fit_name", "rmsle as rmsle_at_stop"
    )
    train_models(features, trained.path, settings)
    fits_df = trained.fits.progress().join(paused_df, ["meter", "fit_name"])
    error_columns = "rmsle_at_stop", "rmsle", "constant_rmsle", "holdout_rmsle"
    return fits_df.join(
        trained.report().select("meter", "holdout_rmsle"), "meter"
    ).select("meter", "fit_name", "train_rows", "fitted_in_run", *error_columns)


def final_models(
    spark: SparkSession, folder: str, settings: BoostingSettings = PREVIEW
) -> DataFrame:
    """Fit each meter's model on all its usable rows, save it and report its training error."""
    training = _build_training_set(spark, folder)
    models = fit_final_models(training, settings)
    _create_scratch_model_folder(spark).final.save(models)
    return evaluation.fit_report(training, models)


def cross_validate(
    spark: SparkSession, folder: str, settings: BoostingSettings = PREVIEW
) -> DataFrame:
    """Cross-validate each meter on five expanding folds and save the models as an ensemble."""
    training = _build_training_set(spark, folder, DEFAULT_FOLDS)
    models = fit_models(training, fold_fits(training, settings))
    _create_scratch_model_folder(spark).ensemble.save(models)
    return evaluation.fold_report(training, models)


def poisson_cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-meter Poisson errors on five expanding folds and the ensemble's holdout errors."""
    features = build_training_features(
        Inputs(spark, folder), scratch_path(spark, "features")
    )
    trained = validate_poisson_models(features, scratch_path(spark, "models"))
    return trained.report("folds").join(trained.report("holdout"), "meter", "left")


def holdout_scores(
    spark: SparkSession, folder: str, settings: BoostingSettings = PREVIEW
) -> DataFrame:
    """Score every usable row after the cutoff with its meter's fold models."""
    return _score_holdout(spark, folder, settings).select(
        *READING_COLUMNS, "preds", *SUMMARY_COLUMNS
    )


def holdout_error_by_segment(
    spark: SparkSession, folder: str, settings: BoostingSettings = PREVIEW
) -> DataFrame:
    """Report the ensemble's holdout error and bias by site, use, size class, hour and building."""
    return error_by_segment(_score_holdout(spark, folder, settings))


def model_store_reload(
    spark: SparkSession, folder: str, settings: BoostingSettings = PREVIEW
) -> DataFrame:
    """Compare the final models' holdout predictions before and after a save/load round trip."""
    features_df, limits = training_table(*Inputs(spark, folder).training)
    fitted_models = fit_final_models(TrainingSet.of(features_df, limits), settings)
    store = _create_scratch_model_folder(spark).final
    store.save(fitted_models)
    loaded_models = store.load()
    comparison_df = compare_models(
        holdout_rows(features_df), fitted_models, loaded_models
    )
    return comparison_df.join(
        evaluation.model_shapes(spark, loaded_models), "meter"
    ).selectExpr(
        *READING_COLUMNS,
        "input_count",
        "prediction",
        "other_prediction as reloaded_prediction",
    )


def boosting_error_curve(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = BoostingSettings(rounds=20),
) -> DataFrame:
    """Report training and holdout error by tree count, to tune each meter's boosting rounds."""
    return evaluation.error_curve(_build_training_set(spark, folder), settings)


def parameter_search(
    spark: SparkSession, folder: str, settings: BoostingSettings = PREVIEW
) -> DataFrame:
    """Run a grid search over two learning rates and two tree sizes on each meter's latest fold."""
    training = _build_training_set(spark, folder, DEFAULT_FOLDS)
    candidates = [
        replace(settings, learning_rate=rate, max_leaves=leaves)
        for rate, leaves in product((0.1, 0.2), (8, 40))
    ]
    return evaluation.parameter_search(training, candidates)


def feature_importance(
    spark: SparkSession, folder: str, settings: BoostingSettings = PREVIEW
) -> DataFrame:
    """Report feature importances for each meter's final model."""
    training = _build_training_set(spark, folder)
    return evaluation.feature_importance(training, fit_final_models(training, settings))


def forecast(
    spark: SparkSession, folder: str, settings: BoostingSettings = PREVIEW
) -> DataFrame:
    """Score every request with its meter's saved model; the job's CSV export is sorted."""
    features, models = prepare_scoring(Inputs(spark, folder), settings)
    stored_forecast = forecast_all(features, models, scratch_path(spark, "forecast"))
    return stored_forecast.table.read().select("row_id", "meter_reading")


def poisson_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Score every request with its meter's saved Poisson model and join the model's metrics."""
    inputs = Inputs(spark, folder)
    training = build_training_features(inputs, scratch_path(spark, "features"))
    limits = training.size_limits()
    scoring = build_scoring_features(
        inputs, scratch_path(spark, "scoring-features"), limits
    )
    output_paths = scratch_path(spark, "models"), scratch_path(spark, "forecast")
    trained, stored_forecast = forecast_with_poisson(training, scoring, *output_paths)
    return lookup(
        stored_forecast.table.read(), trained.report().drop("converged"), ["meter"]
    )


def forecast_one_meter(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = PREVIEW,
    meter: int = 3,
) -> DataFrame:
    """Score one meter twice to simulate a restart, and return the stored forecast."""
    inputs = Inputs(spark, folder)
    features, models = prepare_scoring(inputs, settings, meter)
    stored_forecast = StoredForecast(spark, scratch_path(spark, "forecast"))
    stored_forecast.start_unscored(inputs["requests"])
    forecast_meter(features, models, stored_forecast.path, meter)
    forecast_meter(features, models, stored_forecast.path, meter)
    return stored_forecast.table.read().selectExpr(
        "row_id", "meter", "meter_reading is not null as scored", "meter_reading"
    )


def ensemble_forecast(
    spark: SparkSession, folder: str, settings: BoostingSettings = PREVIEW
) -> DataFrame:
    """Score every request with its meter's fold models to get a point estimate and a range."""
    inputs = Inputs(spark, folder)
    features_df, limits = training_table(*inputs.training)
    requests_df, models = run_concurrently(
        spark,
        lambda: materialize(
            scoring_features(*inputs.scoring, limits), "requests", ["meter"]
        ),
        lambda: _fit_fold_models(features_df, limits, settings),
    )
    return score(requests_df, models).select(
        "row_id", "meter", "preds", *SUMMARY_COLUMNS
    )


def retrain_and_promote(
    spark: SparkSession, folder: str, settings: ModelSettings = PREVIEW
) -> DataFrame:
    """Retrain models from two weeks before the cutoff and report which meters get a new one."""
    features = build_training_features(
        Inputs(spark, folder), scratch_path(spark, "features")
    )
    training = TrainingSet.of(features.table.read(), features.size_limits())
    earlier_training = training.with_cutoff(features.table.read(), EARLIER_CUTOFF)
    store = _create_scratch_model_folder(spark).final
    store.save(models_to_cutoff(earlier_training, settings))
    return retrain_models(features, store, settings, training=training)


def poisson_retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain two-week-old Poisson models and report which meters get one with lower deviance."""
    return retrain_and_promote(spark, folder, PoissonSettings())


def prediction_csv_files(
    spark: SparkSession, folder: str, settings: BoostingSettings = PREVIEW
) -> DataFrame:
    """Export each meter's holdout predictions and forecast to CSV, then read them back."""
    run = FullRun(Inputs(spark, folder), scratch_path(spark, "run"), settings)
    path = scratch_path(spark, "prediction-files")
    run.run()
    formats = {
        "holdout": exports.export_holdout_files(run.models, f"{path}/holdout"),
        "forecast": exports.export_forecast_files(run.forecast, f"{path}/forecast"),
    }

    def read_export(kind: str, keys: list[str], prediction_column: str) -> DataFrame:
        schema = build_schema(*keys).add(prediction_column, "double")
        df = exports.read_meter_files(spark, f"{path}/{kind}", schema, formats[kind])
        return df.withColumnRenamed(prediction_column, "prediction")

    columns = ["building_id", "ts", "meter_reading"]
    dfs = {
        "holdout": read_export("holdout", columns, "preds_median"),
        "forecast": read_export("forecast", ["row_id"], "meter_reading_pred"),
    }
    return union_labelled(dfs, "kind").select(
        "kind", "meter", "row_id", *columns, "prediction"
    )


def files_to_forecast_run(
    spark: SparkSession, folder: str, settings: BoostingSettings = PREVIEW
) -> DataFrame:
    """Run the pipeline from CSV files, stop and resume it midway, and report stage outputs."""
    inputs = Inputs(spark, folder)
    csv_inputs = Inputs(spark, scratch_path(spark, "csv-inputs"), "csv")
    map_concurrently(
        spark, lambda n: write_csv(inputs[n], csv_inputs.paths[n]), FORECAST_INPUTS
    )
    run = FullRun(csv_inputs, scratch_path(spark, "run"), settings)
    run.run(until="scoring_features")
    run.run()
    return run.stage_report()


def prepare_scoring(
    inputs: Inputs, settings: BoostingSettings, meter: int | None = None
) -> tuple[ScoringFeatures, ModelStore]:
    """Build and save the scoring features and the final models for one meter or all meters."""
    spark = inputs.spark
    features_df, limits = training_table(*inputs.training, meter=meter)
    store = _create_scratch_model_folder(spark).final
    scoring, _ = run_concurrently(
        spark,
        lambda: build_scoring_features(
            inputs, scratch_path(spark, "scoring-features"), limits
        ),
        lambda: store.save(
            fit_final_models(TrainingSet.of(features_df, limits), settings)
        ),
    )
    return scoring, store


def _build_training_set(
    spark: SparkSession, folder: str, folds: int = 0
) -> TrainingSet:
    return TrainingSet.of(*training_table(*Inputs(spark, folder).training), folds=folds)


def _create_scratch_model_folder(spark: SparkSession) -> TrainedModels:
    return TrainedModels(spark, scratch_path(spark, "models"))


def _fit_fold_models(
    features_df: DataFrame, limits: SizeLimits, settings: BoostingSettings
) -> Models:
    training = TrainingSet.of(features_df, limits, folds=DEFAULT_FOLDS)
    return fit_models(training, fold_fits(training, settings))


def _score_holdout(
    spark: SparkSession, folder: str, settings: BoostingSettings
) -> DataFrame:
    features_df, limits = training_table(*Inputs(spark, folder).training)
    holdout_table = _create_scratch_model_folder(spark).holdout
    holdout_table.write(
        score_holdout(features_df, _fit_fold_models(features_df, limits, settings))
    )
    return holdout_table.read()
