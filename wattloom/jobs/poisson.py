"""Validate, refit and save Poisson models, which preserve totals, then forecast with them."""

from datetime import datetime

from pyspark.sql import DataFrame

from wattloom.jobs.features import ScoringFeatures, TrainingFeatures
from wattloom.jobs.forecast import StoredForecast, forecast_all
from wattloom.jobs.training import TrainedModels
from wattloom.models.ledger import resume_fits
from wattloom.models.poisson import PoissonModel, example_deviance
from wattloom.models.scoring import with_preds
from wattloom.models.settings import PoissonSettings
from wattloom.models.training_set import TrainingSet
from wattloom.operators.frames import small_frame, summarize
from wattloom.plans.model_inputs import DEFAULT_CUTOFF

_TRAIN, _HOLDOUT = 0, 1
_FITS = {"final": _HOLDOUT, "to_cutoff": _TRAIN}


def train_poisson_models(
    training_features: TrainingFeatures,
    output_dir: str,
    settings: PoissonSettings = PoissonSettings(),
    cutoff: datetime = DEFAULT_CUTOFF,
    max_fits: int | None = None,
) -> TrainedModels:
    """For each meter, train on rows up to the cutoff, evaluate on later rows, then refit on all.

    The refitted models are saved as the directory's `final` models, usable by any forecast job.
    The 'summary' report holds their totals and the holdout deviance; 'effects' holds their feature
    effects. Like `train_models`, the job pauses after `max_fits` and resumes after an interruption.
    """
    dataset = TrainingSet.of(
        training_features.table.read(), training_features.size_limits(), cutoff
    )
    trained = TrainedModels(dataset.spark, output_dir)
    completed_fits = resume_fits(dataset, _FITS, settings, trained.fits, max_fits)
    final_models, cutoff_models = (
        {
            meter: fit.model
            for (meter, name), fit in completed_fits.items()
            if name == fit_name
        }
        for fit_name in _FITS
    )
    trained.save_report("summary", _build_summary(dataset, cutoff_models, final_models))
    trained.save_report("effects", _build_feature_effects(dataset, final_models))
    trained.final.save(final_models)
    return trained


def forecast_with_poisson(
    training_features: TrainingFeatures,
    scoring_features: ScoringFeatures,
    model_dir: str,
    output_dir: str,
    settings: PoissonSettings = PoissonSettings(),
    cutoff: datetime = DEFAULT_CUTOFF,
    max_fits: int | None = None,
) -> tuple[TrainedModels, StoredForecast]:
    """Train and save models to `model_dir`, then overwrite the forecast using the saved models."""
    trained = train_poisson_models(
        training_features, model_dir, settings, cutoff, max_fits
    )
    return trained, forecast_all(scoring_features, trained.final, output_dir)


def _build_summary(
    dataset: TrainingSet,
    cutoff_models: dict[int, PoissonModel],
    final_models: dict[int, PoissonModel],
) -> DataFrame:
    totals_df = summarize(
        with_preds(dataset.examples, final_models),
        ["meter"],
        row_count="sum(weight)",
        mean_reading="sum(total) / sum(weight)",
        mean_fitted="sum(weight * preds[0]) / sum(weight)",
    )
    holdout_df = with_preds(
        dataset.examples.filter(f"block = {_HOLDOUT}"), cutoff_models
    )
    deviance_df = summarize(
        holdout_df, ["meter"], holdout_deviance=example_deviance("preds[0]")
    )

    # The baseline prediction is constant, so each block can be aggregated into a single example.
    sum_exprs = {name: f"sum({name})" for name in ("weight", "total", "total_log")}
    blocks_df = summarize(dataset.examples, ["meter", "block"], **sum_exprs)
    means_df = blocks_df.filter(f"block = {_TRAIN}").selectExpr(
        "meter", "total / weight as train_mean"
    )
    baseline_preds_df = blocks_df.filter(f"block = {_HOLDOUT}").join(means_df, "meter")
    baseline_df = summarize(
        baseline_preds_df, ["meter"], constant_deviance=example_deviance("train_mean")
    )

    convergence_rows = [
        (meter, model.converged) for meter, model in final_models.items()
    ]
    convergence_df = small_frame(
        dataset.spark, convergence_rows, "meter int, converged boolean"
    )
    return totals_df.join(deviance_df.join(baseline_df, "meter"), "meter", "left").join(
        convergence_df, "meter"
    )


def _build_feature_effects(
    dataset: TrainingSet, models: dict[int, PoissonModel]
) -> DataFrame:
    """Return each feature's prediction multiplier (`factor`): per unit, when null, or per level."""
    rows = []
    for meter, model in models.items():
        for name, (low, _, high) in model.ranges.items():
            rows.append(
                (meter, name, "per_unit", None, model.slopes[name] / (high - low))
            )
        rows += [
            (meter, name, "missing", None, value)
            for name, value in model.missing.items()
        ]
        for name, effects in model.levels.items():
            rows += [
                (meter, name, "level", level, value) for level, value in effects.items()
            ]
    schema = "meter int, input_name string, kind string, level string, effect double"
    effects = small_frame(dataset.spark, rows, schema)
    return effects.selectExpr("* except (effect)", "exp(effect) as factor")
