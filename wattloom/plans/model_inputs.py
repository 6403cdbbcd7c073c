"""Prepare model inputs: label filtering, encoding, imputation, train/test split and folds."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import ceil_epoch_hour, timestamp_ntz_literal
from wattloom.operators.folds import with_folds, with_ranked_folds
from wattloom.operators.frames import summarize, summarize_each
from wattloom.operators.ordering import GroupOrder
from wattloom.plans.encoding import Encoding, level_counts
from wattloom.plans.sizes import SizeLimits, with_size_class
from wattloom.schema import (
    CYCLICAL_FEATURES,
    READING_COLUMNS,
    READING_KEY,
    WEATHER_MEASURES,
)
from wattloom.sources.workspace import materialize

DEFAULT_CUTOFF = datetime(2016, 10, 31)
DEFAULT_FOLDS = 5

# Wind direction is represented only by its sine and cosine.
MEASURED_INPUTS = (
    *(name for name in WEATHER_MEASURES if name != "wind_direction"),
    "age",
)
NUMERIC_INPUTS = (*MEASURED_INPUTS, *CYCLICAL_FEATURES)
NULLABLE_INPUTS = (*MEASURED_INPUTS, "wind_dir_sin", "wind_dir_cos")

USABLE_CONDITION = "meter_reading >= 0"
TIME_ORDER = ("ts", "building_id", "meter_reading")

_EPOCH = datetime(1970, 1, 1)


def filter_usable(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null, non-negative label."""
    return rows.filter(USABLE_CONDITION)


def with_dataset(rows: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Add a `dataset` column: 'train' up to and including the cutoff, otherwise 'test'."""
    return rows.withColumn(
        "dataset",
        F.when(F.col("ts") <= timestamp_ntz_literal(cutoff), "train").otherwise("test"),
    )


def train_rows(rows: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Return the usable rows up to and including the cutoff."""
    return filter_usable(rows).filter(F.col("ts") <= timestamp_ntz_literal(cutoff))


def holdout_rows(rows: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Return the usable rows after the cutoff."""
    return filter_usable(rows).filter(F.col("ts") > timestamp_ntz_literal(cutoff))


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Count usable rows per meter and `hour_ending`.

    The result stays small regardless of the number of buildings.
    """
    hours = filter_usable(rows).select(
        "meter", ceil_epoch_hour("ts").alias("hour_ending")
    )
    return summarize(hours, hours.columns, rows="count(*)")


def counts_to_cutoff(counts: DataFrame, rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Restrict the `hourly_counts` of `rows` to the period up to and including the cutoff.

    `rows` is scanned only if the cutoff is not on an hour boundary.
    """
    cutoff_hour = cutoff.replace(minute=0, second=0, microsecond=0)
    full_hours = counts.filter(
        F.col("hour_ending") <= (cutoff_hour - _EPOCH) // timedelta(hours=1)
    )
    if cutoff == cutoff_hour:
        return full_hours
    partial_hour = train_rows(rows, cutoff).filter(
        F.col("ts") > timestamp_ntz_literal(cutoff_hour)
    )
    return full_hours.union(hourly_counts(partial_hour))


def with_time_folds(
    train: DataFrame,
    folds: int = DEFAULT_FOLDS,
    counts: DataFrame | None = None,
    by: Sequence[str] = (),
    **aggs: str,
) -> DataFrame:
    """Assign chronological folds per meter using `with_folds`.

    If given, `counts` must be the `hourly_counts` of `train`.
    """
    df = train.withColumn("hour_ending", ceil_epoch_hour("ts"))
    order = ["hour_ending", *TIME_ORDER]
    return with_folds(df, ["meter"], order, folds, counts, by, **aggs).drop(
        "hour_ending"
    )


def with_time_folds_and_position(
    train: DataFrame, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Assign folds like `with_time_folds` and add each row's `position`, which requires a sort."""
    return with_ranked_folds(
        train, GroupOrder.balanced(train, ["meter"], TIME_ORDER), folds
    )


@dataclass(frozen=True)
class FittedCategories:
    """The size limits of a training table, and the `level_counts` of its usable rows."""

    limits: SizeLimits
    counts: DataFrame

    @classmethod
    def fit(cls, repaired: DataFrame) -> "FittedCategories":
        """Fit the size limits and the category levels that depend on them in a single scan."""
        grouped = summarize(
            repaired,
            ["meter", "site_id", "primary_use", "square_feet"],
            all_rows="count(*)",
            usable_rows=f"count_if({USABLE_CONDITION})",
        )
        grouped = materialize(grouped, "building-kinds")
        limits = SizeLimits.fit(grouped, "all_rows")
        classified = with_size_class(grouped.filter("usable_rows > 0"), limits)
        return cls(limits, level_counts(classified, "usable_rows"))

    def encoding(self) -> Encoding:
        """Build an encoding from the fitted category levels."""
        return Encoding.from_counts(self.counts)


def encode_inputs(
    features: DataFrame, encoding: Encoding, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return usable rows with their label, dataset split, numeric inputs and one-hot indicators."""
    return with_dataset(filter_usable(features), cutoff).select(
        *READING_COLUMNS,
        "dataset",
        *NUMERIC_INPUTS,
        encoding.indicators().alias("indicators"),
    )


def align_indicators(scoring: DataFrame, encoding: Encoding) -> DataFrame:
    """One-hot encode requests in the training order and list columns with unseen levels."""
    return scoring.select(
        "row_id",
        "meter",
        encoding.indicators().alias("indicators"),
        encoding.unseen_columns().alias("unseen_columns"),
    )


def impute_inputs(features: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Impute nullable inputs with the per-meter training mean, falling back to 0.

    `missing` flags the imputed values. `features` is scanned twice.
    """
    mean_exprs = {f"mean_{name}": f"avg({name})" for name in NULLABLE_INPUTS}
    means = materialize(
        summarize(train_rows(features, cutoff), ["meter"], **mean_exprs), "means"
    )
    missing_flags = ", ".join(f"int({name} is null)" for name in NULLABLE_INPUTS)
    return (
        with_dataset(filter_usable(features), cutoff)
        .join(means, "meter", "left")
        .selectExpr(
            *READING_KEY,
            "dataset",
            *(
                f"coalesce({name}, mean_{name}, 0D) as {name}"
                for name in NULLABLE_INPUTS
            ),
            f"array({missing_flags}) as missing",
        )
    )


def summarize_dataset_splits(
    rows: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Summarize the time range, row counts and building counts per meter and train/test split."""
    split_aggs = {
        split: {
            "first_ts": f"min(ts) filter (where dataset = '{split}')",
            "last_ts": f"max(ts) filter (where dataset = '{split}')",
            "row_count": f"count_if(dataset = '{split}')",
            "usable_here": f"count_if(dataset = '{split}' and {USABLE_CONDITION})",
            "usable_anywhere": f"count_if({USABLE_CONDITION})",
        }
        for split in ("train", "test")
    }
    series_stats = summarize_each(
        with_dataset(rows, cutoff), ["building_id", "meter"], "dataset", split_aggs
    )
    return summarize(
        series_stats.filter("row_count > 0"),
        ["meter", "dataset"],
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        row_count="sum(row_count)",
        usable_rows="sum(usable_here)",
        building_count="count_if(usable_here > 0)",
        only_here_buildings="count_if(usable_here > 0 and usable_here = usable_anywhere)",
    )
