"""Changing a training set's cutoff does not require re-aggregating all of its rows."""

from datetime import timedelta

import pytest

from tests.support import assert_same_rows, collect_rows
from tests.test_poisson import CUTOFF, TRUE_MEAN_EXPR, make_feature_rows
from wattloom.models.training_set import TrainingSet
from wattloom.plans.sizes import SizeLimits


@pytest.mark.parametrize("hours", [0, 301], ids=["none divided", "some divided"])
def test_changing_cutoff_matches_full_rebuild(spark, hours):
    df = make_feature_rows(spark, TRUE_MEAN_EXPR)
    overrides = "id div 48 / 100 as day_sin", "if(id = 7, null, ts) as ts"
    df = df.selectExpr("* except (day_sin, ts)", *overrides)
    new_cutoff = CUTOFF - timedelta(hours=hours)
    updated = TrainingSet.of(df, SizeLimits(), CUTOFF).with_cutoff(df, new_cutoff)
    rebuilt = TrainingSet.of(df, SizeLimits(), new_cutoff)
    assert updated.specs == rebuilt.specs
    assert_same_rows(
        *(collect_rows(t.examples.filter("block = 0")) for t in (updated, rebuilt))
    )
    assert_same_rows(
        *(
            [(b.number, b.rows, b.mean, b.spread) for b in t.blocks]
            for t in (updated, rebuilt)
        )
    )
