"""Data quality audits for the training and scoring tables."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.concurrency import run_concurrently
from wattloom.operators.frames import cached
from wattloom.operators.profile import null_counts
from wattloom.plans import drift, meter_faults, repair_audits
from wattloom.plans.encoding import level_counts
from wattloom.plans.features import (
    scoring_size_limits,
    training_size_limits,
    with_calendar,
)
from wattloom.plans.model_inputs import FittedCategories
from wattloom.plans.repair import Timeline, repair_requests
from wattloom.plans.sizes import with_size_class
from wattloom.sources.inputs import Inputs
from wattloom.sources.workspace import materialize


def merge_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count after each merge step."""
    return repair_audits.merge_row_counts(*Inputs(spark, folder).training)


def null_counts_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per column before and after each repair stage of the training table."""
    timeline = Timeline.of(*Inputs(spark, folder).training)
    with cached(timeline.rows):
        null_patterns = repair_audits.count_null_patterns(timeline)
        final_counts = null_counts(timeline.repaired(), repair_audits.TRAINING_COLUMNS)
        return repair_audits.training_null_report(
            null_patterns, materialize(final_counts, "null-counts")
        )


def filled_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count observed and forward-filled training labels per series."""
    return repair_audits.filled_label_audit(
        Timeline.of(*Inputs(spark, folder).training)
    )


def weather_fill_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report weather fill counts and fill distances for the training table."""
    return repair_audits.weather_fill_audit(
        Timeline.of(*Inputs(spark, folder).training)
    )


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List meter outages with their missing and repaired hour counts."""
    return meter_faults.series_gaps(Timeline.of(*Inputs(spark, folder).training))


def constant_reading_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs where a meter reports a constant value for at least one day."""
    return meter_faults.constant_reading_runs(Inputs(spark, folder)["readings"])


def request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which requested series lack historical readings, building metadata or weather."""
    inputs = Inputs(spark, folder)
    return drift.request_coverage(*inputs.scoring, inputs["readings"])


def indicator_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Report which one-hot indicators occur only in training or only in scoring, per meter."""
    inputs = Inputs(spark, folder)
    fitted = FittedCategories.fit(Timeline.of(*inputs.training).repaired())
    scoring = with_size_class(repair_requests(*inputs.scoring), fitted.limits)
    return drift.indicator_mismatch(fitted.counts, level_counts(scoring))


def size_profile_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Report which buildings change size class when the limits are refitted on scoring data."""
    inputs = Inputs(spark, folder)
    limits = run_concurrently(
        spark,
        lambda: training_size_limits(Timeline.of(*inputs.training)),
        lambda: scoring_size_limits(*inputs.scoring),
    )
    return drift.size_profile_shift(inputs["requests"], inputs["buildings"], *limits)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report where scoring weather and building ages fall outside the training range."""
    inputs = Inputs(spark, folder)
    training = with_calendar(Timeline.of(*inputs.training).repaired(), cycles={})
    scoring = with_calendar(repair_requests(*inputs.scoring), cycles={})
    return drift.feature_drift(training, scoring)
