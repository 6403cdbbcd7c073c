"""Rows with identical features are aggregated in tasks of bounded size."""

from tests.support import assert_same_rows, collect_rows, settings
from tests.test_poisson import CUTOFF, TRUE_MEAN_EXPR, make_feature_rows
from wattloom.models.training_set import TrainingSet
from wattloom.operators.ordering import TASK_ROWS_SETTING
from wattloom.plans.sizes import SizeLimits


def test_aggregating_across_many_tasks_produces_same_examples(spark):
    df = make_feature_rows(spark, TRUE_MEAN_EXPR)
    df = df.selectExpr("* except (hour_sin)", "id % 24 / 24 as hour_sin")
    baseline = TrainingSet.of(df, SizeLimits(), CUTOFF)
    with settings(spark, {TASK_ROWS_SETTING: 100}):
        partitioned = TrainingSet.of(df, SizeLimits(), CUTOFF)
    assert len(partitioned.examples.inputFiles()) > 12
    assert_same_rows(
        collect_rows(partitioned.examples), collect_rows(baseline.examples)
    )
