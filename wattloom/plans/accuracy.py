"""Evaluation of predictions against actual meter readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.categories import to_category_level
from wattloom.functions.ensemble import ensemble_summary
from wattloom.functions.errors import log_residual
from wattloom.operators.frames import summarize
from wattloom.plans.encoding import CATEGORY_COLUMNS
from wattloom.schema import READING_KEY
from wattloom.sources.workspace import materialize

SEGMENT_COLUMNS = (*CATEGORY_COLUMNS, "hour", "building_id")

# Aggregate expression that combines per-group `pair_errors` rows into an overall RMSLE.
POOLED_RMSLE = "sqrt(try_divide(sum(used_pairs * rmsle * rmsle), sum(used_pairs)))"


def pair_errors(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `rmsle` of `prediction` against `meter_reading` per group.

    Pairs where either value is null or at most -1 have no defined log1p and are counted as skipped.
    """
    return summarize(
        pairs_df.withColumn("residual", log_residual("prediction", "meter_reading")),
        keys,
        used_pairs="count(residual)",
        skipped_pairs="count(*) - count(residual)",
        rmsle="sqrt(avg(residual * residual))",
    )


def error_by_meter(
    actual_df: DataFrame,
    predicted_df: DataFrame,
    join_keys: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Join predictions to actuals and compute the per-meter and overall RMSLE."""
    pairs_df = actual_df.join(predicted_df, list(join_keys), "left")
    meter_errors = materialize(pair_errors(pairs_df, ["meter"]), "meter-errors")
    return meter_errors.withColumn(
        "overall_rmsle", meter_errors.selectExpr(POOLED_RMSLE).scalar()
    )


def with_ensemble_summary(df: DataFrame, predictions_col: str = "preds") -> DataFrame:
    """Add the lower quantile, median, upper quantile and mean of each row's prediction array."""
    sorted_preds_df = df.withColumn("_ascending", F.sort_array(predictions_col))
    return sorted_preds_df.withColumns(ensemble_summary("_ascending")).drop(
        "_ascending"
    )


def error_by_segment(
    scored_df: DataFrame, dimensions: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute the RMSLE and bias of `preds_median` per meter, dimension and level."""
    residuals = scored_df.withColumns(
        {
            "y": F.log1p("meter_reading"),
            "residual": log_residual("preds_median", "meter_reading"),
        }
    )
    level_columns = [to_category_level(name).alias(name) for name in dimensions]
    return summarize(
        residuals.unpivot(
            ["meter", "y", "residual"], level_columns, "dimension", "level"
        ),
        ["meter", "dimension", "level"],
        row_count="count(*)",
        mean_log_reading="avg(y)",
        bias="avg(residual)",
        rmsle="hypot(avg(residual), stddev_pop(residual))",
    )
