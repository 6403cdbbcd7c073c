"""Champion/challenger retraining: promote a candidate only if it beats the current model."""

from datetime import datetime

from pyspark.sql import DataFrame

from wattloom.concurrency import map_concurrently
from wattloom.jobs.features import TrainingFeatures
from wattloom.models.evaluation import block_report
from wattloom.models.learners import learner_for, models_to_cutoff
from wattloom.models.model import Forecasters
from wattloom.models.scoring import with_preds
from wattloom.models.settings import BoostingSettings, ModelSettings
from wattloom.models.store import ModelStore
from wattloom.models.training_set import TrainingSet
from wattloom.operators.frames import small_frame, summarize
from wattloom.plans.accuracy import with_ensemble_summary
from wattloom.plans.encoding import CATEGORY_COLUMNS
from wattloom.plans.model_inputs import DEFAULT_CUTOFF, NUMERIC_INPUTS, holdout_rows
from wattloom.sources.workspace import materialize, no_statistics_options

_EVALUATION_COLUMNS = (
    "meter",
    "meter_reading",
    "square_feet",
    *CATEGORY_COLUMNS,
    *NUMERIC_INPUTS,
)
_DECISIONS_SCHEMA = (
    "meter int, current_rows bigint, candidate_rows bigint, current_{loss} double,"
    " candidate_{loss} double, promoted boolean, served_{loss} double"
)


def retrain_models(
    stored_features: TrainingFeatures,
    store: ModelStore,
    settings: ModelSettings = BoostingSettings(),
    cutoff: datetime = DEFAULT_CUTOFF,
    training: TrainingSet | None = None,
) -> DataFrame:
    """Train a candidate per meter on rows up to the cutoff and evaluate it on the later rows.

    A candidate is promoted if the meter has no model, or if its holdout loss is lower than that of
    the current model, which should not have been trained on the holdout either. Other meters are
    unchanged. The report's last column is the loss of the model served after promotion.

    Both models are evaluated with the candidate's loss function, which sets the column suffix:
    `rmsle` for trees and `deviance` for Poisson models, where RMSLE would favour underprediction.

    Pass `training` to reuse a `TrainingSet` already built from the same features and cutoff.
    """
    features = stored_features.table.read()
    learner = learner_for(settings)
    training = training or TrainingSet.of(
        features, stored_features.size_limits(), cutoff
    )
    # Holdout rows are spread across every page of the table, so selecting them takes a full scan.
    holdout = holdout_rows(features, cutoff).select(*_EVALUATION_COLUMNS)
    holdout = materialize(
        holdout, "holdout", ["meter"], **no_statistics_options(_EVALUATION_COLUMNS)
    )

    def evaluate(models: Forecasters) -> dict[int, float]:
        scored = with_ensemble_summary(with_preds(holdout, models))
        losses = summarize(
            scored, ["meter"], error=learner.loss("preds_median", "meter_reading")
        )
        return dict(losses.collect())

    current = store.load()
    candidates = models_to_cutoff(training, settings)
    old_loss, new_loss = map_concurrently(
        training.spark, evaluate, [current, candidates]
    )
    promoted = [
        m
        for m in candidates
        if m not in current or (m in new_loss and new_loss[m] < old_loss[m])
    ]
    store.promote({meter: candidates[meter] for meter in promoted})
    served_loss = evaluate(store.load(candidates))

    def build_decision_row(meter: int) -> tuple:
        current_rows = current[meter].fitted_rows if meter in current else 0
        result = (
            old_loss.get(meter),
            new_loss.get(meter),
            meter in promoted,
            served_loss.get(meter),
        )
        return meter, current_rows, candidates[meter].fitted_rows, *result

    schema = _DECISIONS_SCHEMA.format(loss=learner.loss_name)
    decisions = small_frame(
        training.spark, list(map(build_decision_row, candidates)), schema
    )
    holdout_stats = block_report(training).filter(f"block = {training.holdout_block}")
    return decisions.join(holdout_stats, "meter", "left").selectExpr(
        "meter",
        "current_rows",
        "candidate_rows",
        "nvl(rows, 0) as holdout_rows",
        f"current_{learner.loss_name}",
        f"candidate_{learner.loss_name}",
        "constant_rmsle",
        "promoted",
        f"served_{learner.loss_name}",
    )
