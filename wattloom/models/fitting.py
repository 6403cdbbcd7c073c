"""Distributed training of gradient-boosted trees for each meter."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from itertools import product
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from wattloom.concurrency import MAX_CONCURRENT_JOBS, map_concurrently
from wattloom.models.bins import Bins, value_counts
from wattloom.models.boosting import PackedFit, fit_boosted_trees
from wattloom.models.coded import pack_examples
from wattloom.models.model import Member, MeterModel, Models
from wattloom.models.settings import BoostingSettings, ModelSettings
from wattloom.models.training_set import TrainingSet
from wattloom.operators.frames import cached
from wattloom.sources.workspace import ensure_checkpoint_folder, materialize

# MLlib processes one vector at a time. Meters with more partitions than this are trained on packed
# columns instead, which have a higher startup cost but a much lower cost per example.
MAX_VECTOR_PARTITIONS = 10

# Launching a task costs about as much as scanning this many packed examples for a few fits.
EXAMPLES_PER_SCAN_TASK = 1_000_000

# A fit with more partitions per core than this runs alone to avoid cache contention.
MAX_SHARED_WAVES = 8


class Fit(NamedTuple):
    """Specification of a model to fit for each meter on blocks 0 to `last_block`."""

    last_block: int
    settings: ModelSettings


# A (meter, fit) pair.
Task = tuple[int, Fit]

_OnFinished = Callable[[Task, Member, DataFrame], None]


def fit_models(training: TrainingSet, fits: Sequence[Fit]) -> Models:
    """Train an ensemble with one member per fit for every meter that has rows for all fits."""
    blocks = [fit.last_block for fit in fits]
    meters = [
        meter for meter in training.specs if training.rows_through(meter, min(blocks))
    ]
    fitted = run_fits(training, list(product(meters, fits)), max(blocks))
    return {
        m: MeterModel(training.specs[m], [fitted[m, fit] for fit in fits])
        for m in meters
    }


def run_fits(
    training: TrainingSet,
    tasks: Sequence[Task],
    last_block: int,
    on_finished: _OnFinished | None = None,
) -> dict[Task, Member]:
    """Run each fit as a series of distributed jobs over its meter's cached examples.

    As soon as a fit completes, `on_finished` receives the task, the model and the meter's examples
    in blocks 0 to `last_block` (packs if the meter `is_packed`, otherwise vectors). Each result is
    independent of which other fits are run.
    """
    ensure_checkpoint_folder(training.spark)
    pack_tasks = [task for task in tasks if is_packed(training, task[0])]
    vector_tasks = [task for task in tasks if task not in pack_tasks]
    fitted = (
        _run_on_packs(training, pack_tasks, last_block, on_finished)
        if pack_tasks
        else {}
    )
    return fitted | _run_on_vectors(training, vector_tasks, last_block, on_finished)


def is_packed(training: TrainingSet, meter: int) -> bool:
    """Return whether a meter has too many examples to build a feature vector for each."""
    return (
        training.partition_count(meter, training.holdout_block) > MAX_VECTOR_PARTITIONS
    )


def _run_on_packs(
    training: TrainingSet,
    tasks: Sequence[Task],
    last_block: int,
    on_finished: _OnFinished | None,
) -> dict[Task, Member]:
    """Pack each meter's examples once and run all its fits with shared scans of the packs."""
    spark = training.spark
    meters = sorted({meter for meter, _ in tasks})

    def fit_meter(meter: int) -> dict[Task, Member]:
        inputs = training.specs[meter]
        fits = [fit for m, fit in tasks if m == meter]
        blocks = sorted({fit.last_block for fit in fits})
        n_examples = sum(
            block.examples for block in training.blocks_through(meter, last_block)
        )
        with cached(
            pack_examples(training.examples_through(meter, last_block), inputs)
        ) as packs:
            counts = materialize(value_counts(packs, inputs), "value-counts")

            def fit_bins(block: int) -> Bins:
                return Bins.fit(counts.filter(f"block <= {block}"), inputs)

            bins = dict(zip(blocks, map_concurrently(spark, fit_bins, blocks)))
            train_df = packs.filter(f"block <= {blocks[-1]}").select("arrays", "block")
            train_df = train_df.coalesce(math.ceil(n_examples / EXAMPLES_PER_SCAN_TASK))
            models = fit_boosted_trees(
                train_df, [PackedFit(b, bins[b], settings) for b, settings in fits]
            )
            members = {
                (meter, fit): Member(
                    model, training.rows_through(meter, fit.last_block)
                )
                for fit, model in zip(fits, models)
            }
            if on_finished:
                map_concurrently(
                    spark, lambda t: on_finished(t, members[t], packs), members
                )
            return members

    members_by_meter = map_concurrently(spark, fit_meter, meters)
    return {
        task: member for members in members_by_meter for task, member in members.items()
    }


def _run_on_vectors(
    training: TrainingSet,
    tasks: Sequence[Task],
    last_block: int,
    on_finished: _OnFinished | None,
) -> dict[Task, Member]:
    meters = sorted({meter for meter, _ in tasks})

    def build_vectors(meter: int) -> DataFrame:
        examples = training.specs[meter].with_vector(training.dealt(meter, last_block))
        return examples.select("block", "weight", "label", "variance", "features")

    def count_rows(task: Task) -> int:
        meter, fit = task
        return training.rows_through(meter, fit.last_block)

    with ExitStack() as stack:
        vector_dfs = zip(
            meters, map_concurrently(training.spark, build_vectors, meters)
        )
        # A fit reads the vectors only to bin them, then rereads its cached bins at every tree
        # level. Persist the vectors on disk so they don't evict the bins from memory.
        vectors = {
            m: stack.enter_context(cached(df, on_disk=True)) for m, df in vector_dfs
        }

        def run_task(task: Task) -> Member:
            meter, fit = task
            df = vectors[meter].filter(f"block <= {fit.last_block}")
            member = Member(
                _regressor(fit.settings, count_rows(task)).fit(df), count_rows(task)
            )
            if on_finished:
                on_finished(task, member, vectors[meter])
            return member

        # Small fits mostly idle, so run many at once. Large ones saturate the cluster and cache.
        cores = training.spark.sparkContext.defaultParallelism
        tasks_by_concurrency = defaultdict(list)
        fitted = {}
        for meter, fit in sorted(tasks, key=count_rows, reverse=True):
            waves = training.partition_count(meter, fit.last_block) / cores
            max_jobs = (
                MAX_CONCURRENT_JOBS
                if waves <= 1
                else 2 if waves <= MAX_SHARED_WAVES else 1
            )
            tasks_by_concurrency[max_jobs].append((meter, fit))
        for max_jobs, group in sorted(tasks_by_concurrency.items()):
            fitted.update(
                zip(group, map_concurrently(training.spark, run_task, group, max_jobs))
            )
        return fitted


def fit_final_models(training: TrainingSet, settings: BoostingSettings) -> Models:
    """Fit one model per meter on all its rows, including the holdout."""
    return fit_models(training, [Fit(training.holdout_block, settings)])


def fit_to_cutoff(training: TrainingSet, settings: BoostingSettings) -> Models:
    """Fit one model per meter on its rows up to the cutoff, skipping meters that have none."""
    return fit_models(training, [Fit(training.folds, settings)])


def fold_fits(training: TrainingSet, settings: ModelSettings) -> list[Fit]:
    """Return one `Fit` per cross-validation fold, in fold order."""
    return [Fit(fold, settings) for fold in range(training.folds)]


def _regressor(settings: BoostingSettings, rows: int) -> GBTRegressor:
    can_split = rows >= 2 * settings.min_leaf_rows
    return GBTRegressor(
        weightCol="weight",
        maxIter=settings.rounds,
        # MLlib fits each tree after the first to the gradient, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        maxDepth=settings.depth if can_split else 0,
        minWeightFractionPerNode=(
            (settings.min_leaf_rows - 0.5) / rows if can_split else 0.0
        ),
        featureSubsetStrategy=str(float(settings.input_share)),
        seed=settings.seed,
    )
