"""Feature tables and model inputs."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.concurrency import run_concurrently
from wattloom.jobs.exports import IndicatorTables
from wattloom.jobs.features import build_scoring_features, build_training_features
from wattloom.operators.indicators import fit_levels, with_indicator_columns
from wattloom.plans import features, sizes
from wattloom.plans.encoding import CATEGORY_COLUMNS, numbered_levels
from wattloom.plans.model_inputs import (
    FittedCategories,
    align_indicators,
    summarize_dataset_splits,
    encode_inputs,
    impute_inputs,
    train_rows,
    filter_usable,
    with_time_folds_and_position,
)
from wattloom.plans.repair import Timeline, repair_requests
from wattloom.schema import READING_COLUMNS
from wattloom.sources.inputs import Inputs
from wattloom.sources.workspace import (
    ZSTD_WRITE_OPTIONS,
    materialize,
    scratch_path,
    write_table,
)


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training feature job and return the gap-repaired table it writes."""
    output_path = scratch_path(spark, "training-features")
    return build_training_features(Inputs(spark, folder), output_path).table.read()


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring feature job and return the request features it writes."""
    output_path = scratch_path(spark, "scoring-features")
    return build_scoring_features(Inputs(spark, folder), output_path).table.read()


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute date fields, building age and cyclical encodings for each request."""
    return features.calendar_features(*Inputs(spark, folder).scoring)


def building_size_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each building a size class using limits fitted on the training table."""
    inputs = Inputs(spark, folder)
    limits = features.training_size_limits(Timeline.of(*inputs.training))
    return sizes.building_size_profiles(inputs["buildings"], limits)


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode requests with a named column per site, use and size class seen in training."""
    inputs = Inputs(spark, folder)
    columns = "meter_reading", *CATEGORY_COLUMNS
    training, limits = features.training_table(*inputs.training, columns)
    requests = features.scoring_features(*inputs.scoring, limits)
    levels = fit_levels(filter_usable(training), CATEGORY_COLUMNS)
    return with_indicator_columns(
        requests.select("row_id", "meter", *CATEGORY_COLUMNS), levels
    )


def named_indicator_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write wide training and scoring tables per meter and report indicator frequencies."""
    inputs = Inputs(spark, folder)
    (training, limits), requests = run_concurrently(
        spark,
        lambda: features.training_table(*inputs.training),
        lambda: materialize(
            repair_requests(*inputs.scoring), "requests", **ZSTD_WRITE_OPTIONS
        ),
    )
    tables = IndicatorTables(spark, scratch_path(spark, "indicator-tables"))
    tables.write(training, features.with_calendar(requests), limits)
    return tables.report()


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Write each meter's ordered category levels in the format `Encoding.from_counts` reads."""
    fitted = FittedCategories.fit(
        Timeline.of(*Inputs(spark, folder).training).repaired()
    )
    return write_table(
        numbered_levels(fitted.counts), scratch_path(spark, "category-levels")
    )


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label and encoded inputs for each usable training row."""
    repaired = materialize(
        Timeline.of(*Inputs(spark, folder).training).repaired(), "repaired"
    )
    fitted = FittedCategories.fit(repaired)
    return encode_inputs(
        features.with_derived_features(repaired, fitted.limits), fitted.encoding()
    )


def align_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each request with exactly the indicators used to train its meter's model."""
    inputs = Inputs(spark, folder)
    fitted = FittedCategories.fit(Timeline.of(*inputs.training).repaired())
    scoring = sizes.with_size_class(repair_requests(*inputs.scoring), fitted.limits)
    return align_indicators(scoring, fitted.encoding())


def impute_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Impute inputs still null after repair with training means, and flag the imputed values."""
    repaired = Timeline.of(*Inputs(spark, folder).training).repaired()
    return impute_inputs(features.with_calendar(materialize(repaired, "repaired")))


def time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each training row a chronological position and validation fold, per meter."""
    repaired = Timeline.of(*Inputs(spark, folder).training).repaired()
    train = materialize(train_rows(repaired).select(*READING_COLUMNS), "train-rows")
    return with_time_folds_and_position(train).select(
        "meter", "position", "building_id", "ts", "meter_reading", "valid_fold"
    )


def split_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the time range and size of the train and test splits, per meter."""
    return summarize_dataset_splits(
        Timeline.of(*Inputs(spark, folder).training).repaired()
    )
