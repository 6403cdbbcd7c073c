"""Test that the boosting fits for a large meter share scans of the training data."""

from dataclasses import replace

from tests.test_packed_boosting import SMALL_MODEL_SETTINGS, force_packed_boosting
from tests.test_poisson import CUTOFF, TRUE_MEAN_EXPR, make_feature_rows
from wattloom.models import boosting
from wattloom.models.fitting import Fit, run_fits
from wattloom.models.training_set import TrainingSet
from wattloom.models.trees import weighted_trees
from wattloom.plans.sizes import SizeLimits


def test_batched_fits_match_individual_fits_without_extra_scans(spark, monkeypatch):
    force_packed_boosting(monkeypatch)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    training = TrainingSet.of(
        make_feature_rows(spark, TRUE_MEAN_EXPR), SizeLimits(), CUTOFF
    )
    df_class, scans = type(training.examples), []
    original_map_in_arrow = df_class.mapInArrow

    def map_in_arrow_spy(df, func, schema):
        scans.append(schema)
        return original_map_in_arrow(df, func, schema)

    def fit_and_count_scans(*fits):
        scans.clear()
        members = run_fits(training, [(0, fit) for fit in fits], 1)
        return [weighted_trees(members[0, fit].trees) for fit in fits], len(scans)

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    single_round = replace(SMALL_MODEL_SETTINGS, rounds=1)
    stumps = replace(SMALL_MODEL_SETTINGS, learning_rate=0.1, max_leaves=2)
    fits = Fit(1, single_round), Fit(0, stumps), Fit(1, SMALL_MODEL_SETTINGS)
    individual_runs, (trees, scan_count) = list(
        map(fit_and_count_scans, fits)
    ), fit_and_count_scans(*fits)
    assert trees == [expected_trees for [expected_trees], _ in individual_runs]
    assert scan_count == max(count for _, count in individual_runs)
