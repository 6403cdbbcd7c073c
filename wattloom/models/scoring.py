"""Score each row with the model for its meter type."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.concurrency import map_concurrently
from wattloom.models.model import Forecasters, Models
from wattloom.models.training_set import MAX_METER_TYPES
from wattloom.operators.frames import collect_bounded, union_all
from wattloom.plans.accuracy import with_ensemble_summary
from wattloom.plans.encoding import Encoding
from wattloom.plans.model_inputs import DEFAULT_CUTOFF, holdout_rows


def distinct_meters(df: DataFrame) -> list[int]:
    """Return the sorted distinct meter types in `df`."""
    rows = collect_bounded(
        df.select("meter").distinct(), MAX_METER_TYPES, "meter types"
    )
    return sorted(row.meter for row in rows)


def score(features: DataFrame, models: Forecasters) -> DataFrame:
    """Add per-member `preds` and the ensemble summary, failing fast if a meter has no model.

    `features` is scanned once per meter, so it should be materialized, ideally partitioned by meter.
    """
    return with_ensemble_summary(with_preds(features, require_models(features, models)))


def with_preds(
    features: DataFrame, models: Forecasters, member: str | None = None
) -> DataFrame:
    """Add per-member `preds`, dropping rows whose meter has no model."""
    empty_df = features.limit(0).withColumn("preds", F.lit(None).cast("array<double>"))

    def score_meter(meter: int) -> DataFrame:
        return models[meter].predict(features.filter(f"meter = {meter}"), member)

    return union_all(
        [empty_df, *map_concurrently(features.sparkSession, score_meter, models)]
    )


def compare_models(
    features: DataFrame, models: Models, other_models: Models
) -> DataFrame:
    """Score with two final models per meter, adding `prediction` and `other_prediction`."""
    pred_exprs = ["preds[0] as prediction", "other_preds[0] as other_prediction"]
    dfs = [
        features.limit(0).selectExpr("*", "0D as prediction", "0D as other_prediction")
    ]
    for meter, model in require_models(features, models).items():
        scored_df = other_models[meter].predict(features.filter(f"meter = {meter}"))
        scored_df = model.predict(scored_df.withColumnRenamed("preds", "other_preds"))
        dfs.append(scored_df.selectExpr(*features.columns, *pred_exprs))
    return union_all(dfs)


def forecast_requests(features: DataFrame, models: Forecasters) -> DataFrame:
    """Predict `meter_reading` for requests whose meter has a model, using the ensemble median."""
    scored_df = with_ensemble_summary(with_preds(features, models))
    return scored_df.selectExpr("row_id", "meter", "preds_median as meter_reading")


def score_holdout(
    features: DataFrame, models: Forecasters, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Score the usable rows after the cutoff and add their one-hot `indicators`."""
    encoding = Encoding({meter: model.inputs.levels for meter, model in models.items()})
    scored_df = score(holdout_rows(features, cutoff), models)
    return scored_df.withColumn("indicators", encoding.indicators())


def require_models(df: DataFrame, models: Forecasters) -> Forecasters:
    """Return the models for the meters in `df`, raising `LookupError` if any is missing."""
    meters = distinct_meters(df)
    if missing_meters := [meter for meter in meters if meter not in models]:
        raise LookupError(f"no model for the meters {missing_meters}")
    return {meter: models[meter] for meter in meters}
