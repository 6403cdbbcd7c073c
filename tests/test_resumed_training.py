"""Test that an interrupted training job keeps completed fits and never reuses stale ones."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from wattloom.jobs.features import TrainingFeatures, build_training_features
from wattloom.jobs.training import TrainedModels, train_models
from wattloom.models.ledger import TrainingPaused
from wattloom.models.settings import BoostingSettings
from wattloom.sources.inputs import Inputs

SINGLE_TREE_SETTINGS = BoostingSettings(rounds=1, max_leaves=4, min_leaf_rows=10)
CLI_FLAGS = "--rounds 1 --max-leaves 4 --min-leaf-rows 10 --folds 2".split()
ALL_FITS = {(meter, name) for meter in (0, 1) for name in ("fold_0", "fold_1", "final")}


@pytest.fixture(scope="module")
def features(spark, odd_folder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("features")
    training_features = build_training_features(
        Inputs(spark, odd_folder), str(output_dir)
    )
    training_features.table.replace(
        training_features.table.read().filter("meter in (0, 1)")
    )
    return training_features


@pytest.fixture(scope="module")
def uninterrupted(features, tmp_path_factory):
    return train_models(
        features, str(tmp_path_factory.mktemp("models")), SINGLE_TREE_SETTINGS, folds=2
    )


@pytest.fixture
def moved(spark, uninterrupted, tmp_path):
    return TrainedModels(
        spark, shutil.copytree(uninterrupted.path, f"{tmp_path}/models")
    )


def get_fits_where(models, condition):
    return set(
        collect_rows(models.fits.progress().filter(condition), "meter", "fit_name")
    )


def get_pending_fits(features, models, settings=SINGLE_TREE_SETTINGS):
    with pytest.raises(TrainingPaused):
        train_models(features, models.path, settings, folds=2, max_fits=0)
    return get_fits_where(models, "fitted_in_run is null")


def test_changed_settings_invalidate_all_fits_but_old_models_keep_serving(
    features, moved
):
    serving_before = moved.final.serving()
    assert (
        get_pending_fits(features, moved, replace(SINGLE_TREE_SETTINGS, seed=1))
        == ALL_FITS
    )
    assert moved.final.serving() == serving_before


def test_changed_label_invalidates_only_dependent_fits(
    spark, features, moved, tmp_path
):
    updated_features = TrainingFeatures(
        spark, shutil.copytree(features.path, f"{tmp_path}/features")
    )
    new_label = F.expr(
        "meter_reading + int(meter = 1 and ts > timestamp_ntz '2016-10-31') / 1000"
    )
    updated_features.table.replace(
        features.table.read().withColumn("meter_reading", new_label).repartition(3)
    )
    assert get_pending_fits(updated_features, moved) == {(1, "final")}
