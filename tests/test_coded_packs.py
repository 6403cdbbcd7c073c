"""All fits for a large meter share one scan of its examples and traverse trees on encoded data."""

from dataclasses import replace

import numpy as np
import pytest

from tests.test_packed_boosting import SMALL_MODEL_SETTINGS, force_packed_boosting
from tests.test_poisson import CUTOFF, TRUE_MEAN_EXPR, make_feature_rows
from tests.test_single_scans import with_row_counter
from wattloom.models.coded import ColumnGroup, Layout, Pack
from wattloom.models.ledger import FitCheckpointStore, resume_fits
from wattloom.models.training_set import TrainingSet
from wattloom.models.trees import Split, leaf_numbers
from wattloom.plans.sizes import SizeLimits


def test_fitting_and_evaluating_different_blocks_scans_examples_once(
    spark, tmp_path, monkeypatch
):
    force_packed_boosting(monkeypatch)
    training = TrainingSet.of(
        make_feature_rows(spark, TRUE_MEAN_EXPR), SizeLimits(), CUTOFF
    )
    examples_df, rows_read = with_row_counter(training.examples)
    fits = {"early": 0, "final": 1}
    store = FitCheckpointStore(spark, str(tmp_path))
    assert resume_fits(
        replace(training, examples=examples_df), fits, SMALL_MODEL_SETTINGS, store
    )
    assert rows_read.value == training.examples.count()


@pytest.mark.parametrize("depth", [0, 1, 6, 7, 9])
def test_encoded_and_raw_examples_reach_same_leaves(depth):
    rng = np.random.default_rng(depth)
    layout = Layout([[0, 2], [1]], [(0, None), (1, None), (2, 1), (2, 2)])
    codes_a, codes_b = rng.integers(0, 50, (2, 3000))
    columns = [rng.random(50), rng.random(50), rng.integers(0, 3, 50)]
    groups = [
        ColumnGroup({0: columns[0], 2: columns[2]}, codes_a),
        ColumnGroup({1: columns[1]}, codes_b),
    ]
    levels = columns[2][codes_a]
    inputs = [columns[0][codes_a], columns[1][codes_b], levels == 1, levels == 2]

    def build_tree(height):
        if not height:
            return 0.0
        return Split(
            int(rng.integers(4)),
            rng.random(),
            build_tree(height - 1),
            build_tree(height - 1),
        )

    tree = build_tree(depth)
    pack = Pack(layout, groups, np.ones(3000), np.zeros(3000))
    assert (pack.leaf_numbers(tree) == leaf_numbers(tree, inputs)).all()
