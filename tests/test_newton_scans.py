"""A Poisson fit minimizes the number and cost of scans over its examples."""

import numpy as np
import pytest

from tests.support import settings
from tests.test_poisson import (
    CUTOFF,
    HIGH_PRECISION_SETTINGS,
    TRUE_MEAN_EXPR,
    make_feature_rows,
)
from tests.test_single_scans import ARROW_BATCH_SIZE_SETTING, with_row_counter
from wattloom.models import poisson
from wattloom.models.newton import fit_poisson_coefficients
from wattloom.models.poisson import fit_poisson
from wattloom.models.training_set import TrainingSet
from wattloom.plans.sizes import SizeLimits


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(
        make_feature_rows(spark, TRUE_MEAN_EXPR), SizeLimits(), CUTOFF
    )


def test_newton_iterations_share_single_scan_of_examples(spark, training):
    model = fit_poisson(training, 0, 1, HIGH_PRECISION_SETTINGS)
    examples_df, rows_read = with_row_counter(training.examples)
    with settings(spark, {ARROW_BATCH_SIZE_SETTING: 50}):
        coefficients, converged = fit_poisson_coefficients(
            model.design(examples_df), HIGH_PRECISION_SETTINGS
        )
    assert converged and rows_read.value == training.examples.count()
    site_coefficients = model.with_coefficients(coefficients).levels["site_id"]
    assert np.exp(site_coefficients["1"] - site_coefficients["0"]) == pytest.approx(4)


def test_feature_ranges_use_codegen_compatible_aggregate(training, monkeypatch):
    aggregate_calls, summarize = [], poisson.summarize

    def spy_summarize(df, keys, **aggregations):
        aggregate_calls.append(" ".join(map(str, aggregations.values())))
        return summarize(df, keys, **aggregations)

    monkeypatch.setattr(poisson, "summarize", spy_summarize)
    model = fit_poisson(training, 0, 1, HIGH_PRECISION_SETTINGS)
    [range_exprs] = [
        exprs for exprs in aggregate_calls if "min(air_temperature)" in exprs
    ]
    assert "collect_set" not in range_exprs
    assert model.ranges["air_temperature"][::2] == (0, 10)
    assert list(model.levels["primary_use"]) == ["Office", "nan"]
