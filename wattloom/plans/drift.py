"""Data drift and coverage checks between scoring requests and training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.frames import summarize, summarize_each
from wattloom.operators.joins import lookup
from wattloom.plans.merge import with_context
from wattloom.plans.model_inputs import MEASURED_INPUTS, filter_usable
from wattloom.plans.sizes import SizeLimits
from wattloom.schema import SERIES_KEY
from wattloom.sources.workspace import materialize


def request_coverage(
    requests: DataFrame, weather: DataFrame, buildings: DataFrame, readings: DataFrame
) -> DataFrame:
    """Report building metadata, weather and reading history coverage per requested series."""
    request_stats = summarize(
        with_context(requests, weather, buildings),
        SERIES_KEY,
        request_count="count(*)",
        registered="count(site_id) > 0",
        requests_with_weather="count(has_weather)",
    )
    history_stats = summarize(
        filter_usable(readings),
        SERIES_KEY,
        history_times="count(distinct ts)",
        last_history_ts="max(ts)",
    )
    return request_stats.join(history_stats, list(SERIES_KEY), "left").fillna(
        {"history_times": 0}
    )


def indicator_mismatch(
    training_counts: DataFrame, scoring_counts: DataFrame
) -> DataFrame:
    """Compare `level_counts`, marking each indicator as training-only, scoring-only or both."""
    join_keys = ["meter", "indicator"]
    training_df = training_counts.selectExpr(*join_keys, "row_count as training_rows")
    scoring_df = scoring_counts.selectExpr(*join_keys, "row_count as scoring_rows")
    status = (
        F.when(F.isnull("scoring_rows"), "training_only")
        .when(F.isnull("training_rows"), "scoring_only")
        .otherwise("both")
    )
    joined_df = training_df.join(scoring_df, join_keys, "full").withColumn(
        "status", status
    )
    return joined_df.fillna(0, ["training_rows", "scoring_rows"])


def size_profile_shift(
    requests: DataFrame,
    buildings: DataFrame,
    training_limits: SizeLimits,
    scoring_limits: SizeLimits,
) -> DataFrame:
    """Compare each requested building's size class under the training and scoring limits."""
    request_counts = summarize(requests, ["building_id"], request_count="count(*)")
    classified_df = buildings.join(request_counts, "building_id").select(
        "building_id",
        "square_feet",
        "request_count",
        training_limits.classify().alias("training_profile"),
        scoring_limits.classify().alias("scoring_profile"),
    )
    return classified_df.selectExpr(
        "*", "training_profile is distinct from scoring_profile as changed"
    )


def feature_drift(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Compare means per meter and feature, and count scoring values outside the training range."""
    keys = ["meter", "input_name"]
    agg_exprs = {
        name: {
            "training_values": f"count({name})",
            "training_mean": f"avg({name})",
            "training_min": f"double(min({name}))",
            "training_max": f"double(max({name}))",
        }
        for name in MEASURED_INPUTS
    }
    training_stats = summarize_each(
        filter_usable(training_df), ["meter"], "input_name", agg_exprs
    )
    training_stats = materialize(training_stats, "trained-ranges")
    unpivoted_df = scoring_df.unpivot(
        "meter", list(MEASURED_INPUTS), "input_name", "value"
    )
    scoring_stats = summarize(
        lookup(unpivoted_df, training_stats, keys),
        keys,
        scoring_values="count(value)",
        scoring_mean="avg(value)",
        outside_rows="count_if(value not between training_min and training_max)",
    )
    return training_stats.join(scoring_stats, keys, "full").selectExpr(
        *keys,
        "coalesce(training_values, 0) as training_values",
        "coalesce(scoring_values, 0) as scoring_values",
        "training_mean",
        "scoring_mean",
        "training_min",
        "training_max",
        "coalesce(outside_rows, 0) as outside_rows",
    )
