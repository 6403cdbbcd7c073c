"""Model evaluation reports. Each error is paired with a baseline that always predicts the mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.concurrency import map_concurrently
from wattloom.models.fitting import Fit, fit_models, fit_to_cutoff
from wattloom.models.model import Models
from wattloom.models.scoring import with_preds
from wattloom.models.settings import BoostingSettings
from wattloom.models.training_set import (
    LABEL_VARIANCE,
    BlockStats,
    TrainingSet,
    example_rmsle,
)
from wattloom.operators.frames import (
    empty_frame,
    small_frame,
    summarize,
    summarize_each,
    union_all,
)
from wattloom.operators.ordering import preceding_window
from wattloom.plans.encoding import CATEGORY_COLUMNS
from wattloom.plans.model_inputs import NUMERIC_INPUTS

_BLOCK_SCHEMA = (
    "meter int, block int, rows bigint, examples bigint, first_ts timestamp_ntz,"
    " last_ts timestamp_ntz, mean double, spread double, unexplained double, digest bigint"
)


def block_report(training: TrainingSet) -> DataFrame:
    """Report stats per meter and block, with the RMSLE of predicting the mean of earlier blocks."""
    blocks = small_frame(training.spark, training.blocks, _BLOCK_SCHEMA)
    prior_blocks_window = preceding_window(Window.partitionBy("meter").orderBy("block"))
    return blocks.withColumns(
        {
            "earlier_rows": F.sum("rows").over(prior_blocks_window),
            "earlier_total": F.expr("sum(rows * mean)").over(prior_blocks_window),
        }
    ).selectExpr(
        "*", "hypot(spread, mean - earlier_total / earlier_rows) as constant_rmsle"
    )


def model_shapes(spark: SparkSession, models: Models) -> DataFrame:
    """Return the number of input features and boosting rounds for each meter's model."""
    shapes = [(meter, len(m.inputs.names), m.tree_count) for meter, m in models.items()]
    return small_frame(spark, shapes, "meter int, input_count int, rounds int")


def fit_report(training: TrainingSet, final_models: Models) -> DataFrame:
    """Report the training error of each final model."""
    metrics = summarize(
        with_preds(training.examples, final_models),
        ["meter"],
        row_count="sum(weight)",
        rmsle=example_rmsle(F.expr("log1p(preds[0])")),
        constant_rmsle=f"sqrt({LABEL_VARIANCE})",
    )
    return metrics.join(model_shapes(training.spark, final_models), "meter").select(
        "meter", "row_count", "input_count", "rounds", "rmsle", "constant_rmsle"
    )


def fold_report(training: TrainingSet, fold_models: Models) -> DataFrame:
    """Report each fold model's validation error on the block that follows its training data."""
    valid_df = training.examples.filter(f"block between 1 and {training.folds}")
    metrics = summarize(
        with_preds(
            valid_df.selectExpr("*", "block - 1 as fold"), fold_models, member="fold"
        ),
        ["meter", "block"],
        rmsle=example_rmsle(F.expr("log1p(preds[fold])")),
    )
    return describe_folds(training, metrics)


def describe_folds(training: TrainingSet, metrics: DataFrame) -> DataFrame:
    """Build the `fold_report` output from the `rmsle` of each meter and validation `block`."""
    return metrics.join(block_report(training), ["meter", "block"]).selectExpr(
        "meter",
        "block - 1 as fold",
        "earlier_rows as train_rows",
        "rows as valid_rows",
        "first_ts as valid_first_ts",
        "last_ts as valid_last_ts",
        "rmsle",
        "constant_rmsle",
    )


def parameter_search(
    training: TrainingSet, candidates: Sequence[BoostingSettings]
) -> DataFrame:
    """Fit and validate every candidate on the latest fold. Ties go to the simpler model."""
    models = fit_models(
        training, [Fit(training.folds - 1, settings) for settings in candidates]
    )
    predictions = with_preds(
        training.examples.filter(f"block = {training.folds}"), models
    )
    rmsles = F.array(
        *(example_rmsle(F.expr(f"log1p(preds[{n}])")) for n in range(len(candidates)))
    )
    metrics = summarize(predictions, ["meter", "block"], errors=rmsles).selectExpr(
        "meter", "block", "posexplode(errors) as (candidate, rmsle)"
    )
    candidate_params = small_frame(
        training.spark,
        [(index, c.learning_rate, c.max_leaves) for index, c in enumerate(candidates)],
        "candidate int, learning_rate double, max_leaves int",
    )
    return (
        metrics.join(candidate_params, "candidate")
        .join(block_report(training), ["meter", "block"])
        .selectExpr(
            "meter",
            "learning_rate",
            "max_leaves",
            "earlier_rows as train_rows",
            "rows as valid_rows",
            "rmsle",
            "constant_rmsle",
        )
        .withColumn(
            "is_best", _rank_in_meter("rmsle", "max_leaves", "learning_rate") == 1
        )
    )


def error_curve(training: TrainingSet, settings: BoostingSettings) -> DataFrame:
    """Fit on rows up to the cutoff and report training and holdout error per boosting round."""
    if training.folds:
        raise ValueError("the error curve needs a training set without folds")
    models = fit_to_cutoff(training, settings)

    def compute_losses(block: BlockStats) -> DataFrame:
        examples = training.examples.filter(
            f"meter = {block.meter} and block = {block.number}"
        )
        key_columns = {"meter": F.lit(block.meter), "block": F.lit(block.number)}
        return models[block.meter].losses(examples).withColumns(key_columns)

    eval_blocks = [block for block in training.blocks if block.meter in models]
    empty_df = empty_frame(
        training.spark, "meter int, block int, rounds int, loss double"
    )
    curves = union_all(
        [empty_df, *map_concurrently(training.spark, compute_losses, eval_blocks)]
    )
    report = summarize(
        curves.join(block_report(training), ["meter", "block"]),
        ["meter", "rounds"],
        train_rows="sum(if(block = 0, rows, 0))",
        holdout_rows="sum(if(block = 1, rows, 0))",
        train_rmsle="max(sqrt(loss + unexplained)) filter (where block = 0)",
        holdout_rmsle="max(sqrt(loss + unexplained)) filter (where block = 1)",
        constant_rmsle="max(spread) filter (where block = 0)",
    )
    return report.withColumn("is_best", _rank_in_meter("holdout_rmsle", "rounds") == 1)


def feature_importance(training: TrainingSet, final_models: Models) -> DataFrame:
    """Report each feature's share of total split gain and whether it was constant in training."""
    rows = []
    for meter, model in final_models.items():
        levels = model.inputs.levels
        constants = {
            f"{c}_{levels[c][0]}" for c in CATEGORY_COLUMNS if len(levels[c]) == 1
        }
        importances = model.importances(training.spark)
        rows += [
            (meter, n, n in constants, imp)
            for n, imp in zip(model.inputs.names, importances)
        ]
    schema = "meter int, input_name string, is_sole boolean, importance double"
    constant_checks = {
        name: {
            "is_flat": f"count({name}) in (0, count(*)) and min({name}) <=> max({name})"
        }
        for name in NUMERIC_INPUTS
    }
    constant_flags = summarize_each(
        training.examples, ["meter"], "input_name", constant_checks
    )
    return (
        small_frame(training.spark, rows, schema)
        .join(constant_flags, ["meter", "input_name"], "left")
        .selectExpr(
            "meter", "input_name", "nvl(is_flat, is_sole) as is_constant", "importance"
        )
        .withColumn(
            "importance_rank", _rank_in_meter(F.desc("importance"), "input_name")
        )
    )


def _rank_in_meter(*order_by: Column | str) -> Column:
    return F.row_number().over(Window.partitionBy("meter").orderBy(*order_by))
