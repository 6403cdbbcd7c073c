"""Training job: cross-validate, score the holdout, refit on all rows and save the artifacts."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from wattloom.concurrency import run_concurrently
from wattloom.functions.ensemble import SUMMARY_COLUMNS
from wattloom.functions.errors import rmsle
from wattloom.jobs.features import TrainingFeatures
from wattloom.models.evaluation import block_report, describe_folds
from wattloom.models.learners import learner_for
from wattloom.models.ledger import FitCheckpointStore, resume_fits, fold_names
from wattloom.models.model import Forecasters
from wattloom.models.scoring import score_holdout
from wattloom.models.settings import BoostingSettings, ModelSettings
from wattloom.models.store import ModelStore
from wattloom.models.training_set import TrainingSet
from wattloom.operators.frames import small_frame, summarize
from wattloom.plans.encoding import CATEGORY_COLUMNS
from wattloom.plans.model_inputs import (
    DEFAULT_CUTOFF,
    DEFAULT_FOLDS,
    NUMERIC_INPUTS,
    summarize_dataset_splits,
)
from wattloom.schema import READING_COLUMNS, UNORDERED_FEATURES, build_schema
from wattloom.sources.meter_folders import MeterPartitionedTable
from wattloom.sources.workspace import write_table


@dataclass(frozen=True)
class TrainedModels:
    """The artifacts in the training job's output directory."""

    spark: SparkSession
    path: str

    @property
    def fits(self) -> FitCheckpointStore:
        """Checkpoints of all completed fits. Both model stores reference the trees saved here."""
        return FitCheckpointStore(self.spark, f"{self.path}/fits")

    @property
    def final(self) -> ModelStore:
        """Each meter's model fitted on all its rows."""
        return ModelStore(self.spark, f"{self.path}/final_models")

    @property
    def ensemble(self) -> ModelStore:
        """Each meter's fold models."""
        return ModelStore(self.spark, f"{self.path}/fold_models")

    @property
    def holdout(self) -> MeterPartitionedTable:
        """The rows after the cutoff, with their features and the fold models' predictions."""
        path = f"{self.path}/holdout"
        return MeterPartitionedTable(
            self.spark, path, _holdout_schema(), UNORDERED_FEATURES
        )

    def report(self, name: str = "summary") -> DataFrame:
        """Read the 'summary', 'folds' or 'split_ranges' report."""
        return self.spark.read.parquet(f"{self.path}/reports/{name}")

    def save_report(self, name: str, report: DataFrame) -> None:
        """Write a report, overwriting any previous version."""
        write_table(report, f"{self.path}/reports/{name}")


def train_models(
    stored_features: TrainingFeatures,
    output: str,
    settings: ModelSettings = BoostingSettings(),
    cutoff: datetime = DEFAULT_CUTOFF,
    folds: int = DEFAULT_FOLDS,
    max_fits: int | None = None,
) -> TrainedModels:
    """For each meter, train one model per time-ordered fold and a final model on all rows.

    `settings` selects boosted trees or Poisson models.

    Fold models are never trained on labels after the cutoff, so their median forecasts the holdout
    without leakage. The job fails if a meter has too few rows before the cutoff for the folds.

    Each fit is checkpointed on completion. Rerunning after an interruption runs only the remaining
    fits; after a data or settings change, only the affected ones. If `max_fits` is set, the run
    raises `TrainingPaused` after that many fits. Existing models are served until all fits finish.
    """
    features = stored_features.table.read()
    limits = stored_features.size_limits()
    training = TrainingSet.of(
        features, limits, cutoff, folds, stored_features.hourly_counts()
    )
    if late_meters := [
        meter for meter in training.specs if not training.rows_through(meter, folds)
    ]:
        raise ValueError(
            f"too few rows for {folds} folds: meters {late_meters} start after the cutoff"
        )
    trained = TrainedModels(training.spark, output)
    folds_by_name = fold_names(training)
    fits = folds_by_name | {"final": training.holdout_block}
    completed = resume_fits(training, fits, settings, trained.fits, max_fits)

    def combine_fits(names: Iterable[str]) -> tuple[Forecasters, dict[int, list[str]]]:
        by_meter = {
            meter: [completed[meter, name] for name in names]
            for meter in training.specs
        }
        models = {
            m: learner_for(settings).combine([fit.model for fit in by_meter[m]])
            for m in by_meter
        }
        return models, {
            meter: [fit.folder for fit in by_meter[meter]] for meter in by_meter
        }

    (ensemble, fold_dirs), (final, final_dirs) = combine_fits(
        folds_by_name
    ), combine_fits(["final"])
    fold_errors = [
        (meter, fold + 1, completed[meter, name].record.rmsle)
        for meter in training.specs
        for name, fold in folds_by_name.items()
    ]
    fold_errors = small_frame(
        training.spark, fold_errors, "meter int, block int, rmsle double"
    )
    run_concurrently(
        training.spark,
        lambda: trained.holdout.write(score_holdout(features, ensemble, cutoff)),
        lambda: trained.final.save(final, final_dirs),
        lambda: trained.ensemble.save(ensemble, fold_dirs),
        lambda: trained.save_report("folds", describe_folds(training, fold_errors)),
        lambda: trained.save_report(
            "split_ranges", summarize_dataset_splits(features, cutoff)
        ),
    )
    trained.save_report("summary", _build_summary(training, final, trained))
    return trained


def _build_summary(
    training: TrainingSet, final: Forecasters, trained: TrainedModels
) -> DataFrame:
    is_holdout = f"block = {training.holdout_block}"
    split_stats = summarize(
        block_report(training),
        ["meter"],
        train_rows=f"sum(if({is_holdout}, 0, rows))",
        holdout_rows=f"sum(if({is_holdout}, rows, 0))",
        constant_rmsle=f"max(constant_rmsle) filter (where {is_holdout})",
    )
    fold_rmsle_expr = "sort_array(collect_list((fold, rmsle))).rmsle"
    fold_metrics = summarize(
        trained.report("folds"), ["meter"], fold_rmsle=fold_rmsle_expr
    )
    holdout_metrics = summarize(
        trained.holdout.read(),
        ["meter"],
        holdout_rmsle=rmsle("preds_median", "meter_reading"),
    )
    input_counts = [(meter, len(model.inputs.names)) for meter, model in final.items()]
    return (
        split_stats.join(
            small_frame(training.spark, input_counts, "meter int, input_count int"),
            "meter",
        )
        .join(fold_metrics, "meter")
        .join(holdout_metrics, "meter", "left")
        .select(
            "meter",
            "train_rows",
            "holdout_rows",
            "input_count",
            "fold_rmsle",
            "holdout_rmsle",
            "constant_rmsle",
        )
    )


def _holdout_schema() -> StructType:
    schema = build_schema(*READING_COLUMNS, "hour", *CATEGORY_COLUMNS, *NUMERIC_INPUTS)
    schema.add("indicators", ArrayType(IntegerType())).add(
        "preds", ArrayType(DoubleType())
    )
    for name in SUMMARY_COLUMNS:
        schema.add(name, DoubleType())
    return schema
