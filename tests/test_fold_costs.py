"""Fold assignment and validation avoid unnecessary per-row computation."""

from datetime import datetime, timedelta

from tests.support import collect_rows
from tests.test_poisson import CUTOFF, TRUE_MEAN_EXPR, make_feature_rows
from wattloom.functions.clock import ceil_epoch_hour
from wattloom.models import model
from wattloom.models.evaluation import fold_report
from wattloom.models.fitting import fit_models, fold_fits
from wattloom.models.settings import BoostingSettings
from wattloom.models.training_set import TrainingSet
from wattloom.models.trees import leaf_values
from wattloom.operators.frames import small_frame
from wattloom.plans.sizes import SizeLimits


def test_example_is_scored_only_by_its_fold_model(spark, monkeypatch):
    training = TrainingSet.of(
        make_feature_rows(spark, TRUE_MEAN_EXPR), SizeLimits(), CUTOFF, 2
    )
    stump_settings = BoostingSettings(rounds=1, max_leaves=2, min_leaf_rows=20)
    models = fit_models(training, fold_fits(training, stump_settings))
    traversal_count = spark.sparkContext.accumulator(0)

    def spy_leaf_values(tree, inputs):
        traversal_count.add(len(inputs[0]))
        return leaf_values(tree, inputs)

    monkeypatch.setattr(model, "leaf_values", spy_leaf_values)
    report = fold_report(training, models).collect()
    assert [fold.rmsle < fold.constant_rmsle for fold in report] == [True, True]
    assert traversal_count.value == training.examples.filter("block in (1, 2)").count()


def test_timestamps_round_up_to_hour_before_and_after_epoch(spark):
    epoch = datetime(1970, 1, 1)
    hour = timedelta(hours=1)
    hour_starts = [
        datetime(1, 1, 2),
        epoch - hour,
        epoch,
        datetime(2016, 10, 16),
        datetime(9999, 12, 31),
    ]
    timestamps = [
        start + timedelta(microseconds=offset)
        for start in hour_starts
        for offset in (-1, 0, 1)
    ]
    df = small_frame(spark, [(ts,) for ts in timestamps], "ts timestamp_ntz")
    assert collect_rows(df.select(ceil_epoch_hour("ts"))) == [
        (-((epoch - ts) // hour),) for ts in timestamps
    ]
