"""Historical-mean forecasts, used as a benchmark and fallback for the trained models.

Means are computed on ln(1 + reading), which minimizes RMSLE.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.errors import constant_prediction_mse
from wattloom.operators.frames import summarize
from wattloom.operators.joins import lookup
from wattloom.operators.ordering import preceding_window
from wattloom.plans.model_inputs import (
    DEFAULT_CUTOFF,
    filter_usable,
    with_dataset,
    with_time_folds,
)
from wattloom.schema import SERIES_KEY
from wattloom.sources.workspace import materialize

# Grouping keys for the historical means in fallback order, from most to least specific.
BASELINE_KEYS = {
    "series_hour": (*SERIES_KEY, "hour"),
    "series": SERIES_KEY,
    "meter": ("meter",),
}


def baseline_forecast(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Forecast each request with the most specific historical mean available, named in `basis`."""
    hourly_totals = summarize(
        _prepare_history(readings),
        [*SERIES_KEY, F.hour("ts").alias("hour")],
        rows="count(*)",
        total="sum(y)",
    )
    hourly_totals = materialize(hourly_totals, "hourly-history")
    enriched_df = requests.withColumn("hour", F.hour("ts"))
    for basis, keys in BASELINE_KEYS.items():
        means = summarize(
            hourly_totals, keys, **{f"{basis}_mean": "sum(total) / sum(rows)"}
        )
        enriched_df = lookup(enriched_df, means, keys)
    selected_basis = F.coalesce(
        *(F.when(F.isnotnull(f"{b}_mean"), b) for b in BASELINE_KEYS), F.lit("none")
    )
    forecast = F.expm1(F.coalesce(*(f"{basis}_mean" for basis in BASELINE_KEYS)))
    return enriched_df.select(
        "row_id", forecast.alias("meter_reading"), selected_basis.alias("basis")
    )


def baseline_backtest(train_df: DataFrame) -> DataFrame:
    """Compute validation RMSLE per meter and fold, predicting each building's training mean.

    Rows are aggregated once into moments per building and time block. Cumulative sums over the
    blocks then give the training statistics for every fold.
    """
    y = "log1p(meter_reading)"
    moment_exprs = {
        "rows": "count(*)",
        "total": f"sum({y})",
        "variance": f"var_pop({y})",
    }
    partial_stats = with_time_folds(train_df, by=["building_id"], **moment_exprs)
    mean_square = "sum(rows * variance + total * total / rows) / sum(rows)"
    block_stats = summarize(
        partial_stats,
        [*SERIES_KEY, F.col("valid_fold").alias("fold")],
        rows="sum(rows)",
        total="sum(total)",
        variance=f"greatest({mean_square} - pow(sum(total) / sum(rows), 2), 0)",
    )
    block_stats = materialize(block_stats, "fold-blocks")
    meter_totals = summarize(
        block_stats, ["meter", "fold"], rows="sum(rows)", total="sum(total)"
    ).select(
        "meter",
        "fold",
        _sum_before_fold("rows", ["meter"]).alias("train_rows"),
        _sum_before_fold("total", ["meter"]).alias("train_total"),
    )
    series_mean = _sum_before_fold("total", SERIES_KEY) / _sum_before_fold(
        "rows", SERIES_KEY
    )
    validation_blocks = block_stats.withColumn("own_mean", series_mean).filter(
        "fold is not null"
    )
    squared_error = _squared_error("coalesce(own_mean, train_total / train_rows)")
    return summarize(
        lookup(validation_blocks, meter_totals, ["meter", "fold"]),
        ["meter", "fold", "train_rows"],
        valid_rows="sum(rows)",
        unseen_rows="sum(if(own_mean is null, rows, 0))",
        rmsle=F.sqrt(F.sum(squared_error) / F.sum("rows")),
    )


def worst_series(
    readings: DataFrame, cutoff: datetime = DEFAULT_CUTOFF, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` series per meter by total squared baseline error after the cutoff."""
    series_stats = summarize(
        with_dataset(_prepare_history(readings), cutoff),
        SERIES_KEY,
        past_rows="count_if(dataset = 'train')",
        past_total="sum(y) filter (where dataset = 'train')",
        rows="count_if(dataset = 'test')",
        total="sum(y) filter (where dataset = 'test')",
        variance="var_pop(y) filter (where dataset = 'test')",
    )
    series_stats = materialize(series_stats, "series-moments")
    meter_means = summarize(
        series_stats.filter("past_rows > 0"),
        ["meter"],
        meter_mean="sum(past_total) / sum(past_rows)",
    )
    series_errors = lookup(
        series_stats.filter("rows > 0"), meter_means, ["meter"], "inner"
    ).withColumn(
        "squared_error",
        _squared_error("coalesce(try_divide(past_total, past_rows), meter_mean)"),
    )
    rank_window = Window.partitionBy("meter").orderBy(
        F.round("squared_error", 6).desc(), "building_id"
    )
    ranked_df = series_errors.withColumn("error_rank", F.row_number().over(rank_window))
    meter_errors = summarize(series_errors, ["meter"], meter_error="sum(squared_error)")
    return (
        ranked_df.filter(F.col("error_rank") <= top_n)
        .join(meter_errors, "meter")
        .selectExpr(
            "meter",
            "error_rank",
            "building_id",
            "rows as holdout_rows",
            "squared_error",
            "sqrt(squared_error / rows) as rmsle",
            "try_divide(squared_error, meter_error) as error_share",
        )
    )


def _prepare_history(readings: DataFrame) -> DataFrame:
    return filter_usable(readings).distinct().withColumn("y", F.log1p("meter_reading"))


def _sum_before_fold(column: str, keys: Sequence[str]) -> Column:
    # The training-only block has a null fold, which sorts first.
    return F.sum(column).over(
        preceding_window(Window.partitionBy(*keys).orderBy("fold"))
    )


def _squared_error(prediction_expr: str) -> Column:
    mse = constant_prediction_mse(
        F.expr(prediction_expr), F.expr("total / rows"), F.col("variance")
    )
    return F.col("rows") * mse
