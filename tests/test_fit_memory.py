"""Large fits reserve executor memory for the binned examples, which are scanned repeatedly."""

from tests.test_poisson import CUTOFF, TRUE_MEAN_EXPR, make_feature_rows
from wattloom.models import fitting
from wattloom.models.settings import BoostingSettings
from wattloom.models.training_set import TrainingSet
from wattloom.plans.sizes import SizeLimits


def test_feature_vectors_are_cached_on_disk_only(spark):
    training = TrainingSet.of(
        make_feature_rows(spark, TRUE_MEAN_EXPR), SizeLimits(), CUTOFF
    )
    task = (0, fitting.Fit(0, BoostingSettings(rounds=1, max_leaves=2)))
    storage_levels = []
    fitting.run_fits(
        training, [task], 0, lambda *args: storage_levels.append(args[-1].storageLevel)
    )
    assert [(level.useDisk, level.useMemory) for level in storage_levels] == [
        (True, False)
    ]
