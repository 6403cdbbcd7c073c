"""Durable checkpoints of completed fits, so that interrupted training can resume.

A fit writes its model to a new directory and writes its record last, as a commit marker. A fit
without a readable record is incomplete, regardless of any partial output. Records are keyed by a
hash of everything the fit depends on, so changing the data, inputs or settings causes a cache miss.
"""

import json
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from hashlib import sha256
from json import JSONDecodeError
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.concurrency import map_concurrently
from wattloom.models.fitting import Fit, Task
from wattloom.models.learners import learner_for
from wattloom.models.model import Forecaster
from wattloom.models.settings import ModelSettings
from wattloom.models.store import read_model, write_model
from wattloom.models.training_set import TrainingSet, example_rmsle
from wattloom.operators.frames import small_frame
from wattloom.sources import filesystem
from wattloom.sources.meter_folders import get_meter_partition_path

_PROGRESS_SCHEMA = (
    "meter int, fit_name string, fitted_in_run int, train_rows bigint, rmsle double,"
    " constant_rmsle double"
)


class TrainingPaused(Exception):
    """Raised when a run reaches its fit limit while other fits are still pending."""


class PlannedFit(NamedTuple):
    """A named fit for one meter, with a hash of its data, inputs and settings."""

    meter: int
    name: str
    digest: str


class FitRecord(NamedTuple):
    """Metadata for a completed fit: run number, training row count, metrics and model version."""

    run: int
    train_rows: int
    rmsle: float
    constant_rmsle: float
    version: str


class FinishedFit(NamedTuple):
    """A completed fit's record, model and model directory."""

    record: FitRecord
    model: Forecaster
    folder: str


@dataclass(frozen=True)
class FitCheckpointStore:
    """File-based store of completed fits and run plans. Concurrent runs are not supported."""

    spark: SparkSession
    path: str

    def start_run(self, plan: Sequence[PlannedFit]) -> int:
        """Save the plan for a new run and return its 1-based run number."""
        run_number = max(self._run_numbers(), default=0) + 1
        filesystem.write_json(self.spark, self._plan_location(run_number), plan)
        return run_number

    def find(self, fit: PlannedFit) -> FitRecord | None:
        """Return the fit's record, or None if it has not completed."""
        with suppress(FileNotFoundError, JSONDecodeError):
            return FitRecord(
                **filesystem.read_json(self.spark, self._record_location(fit))
            )
        return None

    def add(self, fit: PlannedFit, model: Forecaster, record: FitRecord) -> None:
        """Save a completed fit's model, then its record."""
        write_model(self.spark, model, self.model_folder(fit, record))
        filesystem.write_json(self.spark, self._record_location(fit), record._asdict())

    def model_folder(self, fit: PlannedFit, record: FitRecord) -> str:
        """Return the directory containing a completed fit's model and input list."""
        return f"{get_meter_partition_path(self.path, fit.meter)}/{fit.name}/{record.version}"

    def progress(self) -> DataFrame:
        """Return one row per fit in the latest run's plan, with null results for pending fits."""
        plan = self._latest_plan()
        records = map_concurrently(self.spark, self.find, plan)
        rows = [
            (f.meter, f.name, *(r or [None] * 5)[:4]) for f, r in zip(plan, records)
        ]
        return small_frame(self.spark, rows, _PROGRESS_SCHEMA)

    def _latest_plan(self) -> list[PlannedFit]:
        for run_number in sorted(self._run_numbers(), reverse=True):
            with suppress(JSONDecodeError):
                entries = filesystem.read_json(
                    self.spark, self._plan_location(run_number)
                )
                return list(map(PlannedFit._make, entries))
        return []

    def _run_numbers(self) -> list[int]:
        filenames = filesystem.list_names(self.spark, f"{self.path}/runs")
        return [int(filename.partition(".")[0]) for filename in filenames]

    def _plan_location(self, run_number: int) -> str:
        return f"{self.path}/runs/{run_number:08d}.json"

    def _record_location(self, fit: PlannedFit) -> str:
        return f"{get_meter_partition_path(self.path, fit.meter)}/{fit.name}/{fit.digest}.json"


def fold_names(training: TrainingSet) -> dict[str, int]:
    """Map each fold's fit name to its last training block, in fold order."""
    return {f"fold_{fold}": fold for fold in range(training.folds)}


def resume_fits(
    training: TrainingSet,
    last_blocks: Mapping[str, int],
    settings: ModelSettings,
    store: FitCheckpointStore,
    max_fits: int | None = None,
) -> dict[tuple[int, str], FinishedFit]:
    """Load each meter's named fits from the checkpoint store, running and saving any missing ones.

    A fit trains on all blocks through its last block and is skipped for meters with no rows there.
    It is evaluated on the next block, or on its training data if there is none. If more than
    `max_fits` fits are pending, only that many are run and `TrainingPaused` is raised.
    """
    if max_fits is not None and max_fits < 0:
        raise ValueError("max_fits must not be negative")
    fits = {name: Fit(last_block, settings) for name, last_block in last_blocks.items()}
    plan = {
        (meter, fit): PlannedFit(meter, name, _digest(training, meter, fit))
        for meter in training.specs
        for name, fit in fits.items()
        if training.rows_through(meter, fit.last_block)
    }
    run_number = store.start_run(list(plan.values()))
    records = dict(
        zip(plan, map_concurrently(training.spark, store.find, plan.values()))
    )
    pending = [task for task in plan if records[task] is None]

    def save_fit(task: Task, model: Forecaster, predictions: DataFrame) -> None:
        meter, fit = task
        eval_blocks = training.judged_blocks(meter, fit.last_block)
        predictions = predictions.filter(F.col("block").isin(*eval_blocks))
        [[rmsle]] = predictions.agg(example_rmsle(F.col("log_prediction"))).collect()
        baseline_rmsle = training.constant_rmsle(meter, fit.last_block, eval_blocks)
        records[task] = FitRecord(
            run_number, model.fitted_rows, rmsle, baseline_rmsle, uuid4().hex
        )
        store.add(plan[task], model, records[task])

    fitted = learner_for(settings).run(
        training, pending[:max_fits], training.holdout_block, save_fit
    )
    if remaining := len(pending) - len(fitted):
        raise TrainingPaused(
            f"{remaining} of {len(plan)} fits are unfinished; run the job again"
        )

    def load_fit(task: Task) -> FinishedFit:
        model_dir = store.model_folder(plan[task], records[task])
        model = fitted.get(task) or read_model(training.spark, model_dir)
        return FinishedFit(records[task], model, model_dir)

    keys = ((planned_fit.meter, planned_fit.name) for planned_fit in plan.values())
    return dict(zip(keys, map_concurrently(training.spark, load_fit, plan)))


def _digest(training: TrainingSet, meter: int, fit: Fit) -> str:
    blocks = training.blocks_through(
        meter, training.judged_blocks(meter, fit.last_block)[-1]
    )
    payload = {
        "blocks": [(block.number, block.rows, block.digest) for block in blocks],
        "last_block": fit.last_block,
        # MLlib samples split candidates per partition, so the partition count affects the model.
        "partitions": training.partition_count(meter, training.holdout_block),
        "inputs": asdict(training.specs[meter]),
        "settings": asdict(fit.settings),
    }
    return sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()
