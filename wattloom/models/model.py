"""Per-meter gradient-boosted tree model trained on ln(1 + reading).

Squared loss on that scale minimizes the logarithmic error used to evaluate the models.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.sql import quote_identifier
from wattloom.models.inputs import InputSpec, expanded_inputs
from wattloom.models.trees import leaf_values, weighted_trees
from wattloom.operators.frames import summarize
from wattloom.plans.sizes import with_size_class
from wattloom.sources.workspace import scratch_path

# Up to this many nodes, vectorized evaluation is cheaper than building an MLlib vector per row.
MAX_COLUMNAR_NODES = 5000


class Forecaster(Protocol):
    """Interface that the scoring jobs require of every model type."""

    inputs: InputSpec
    fitted_rows: int

    def predict(self, features: DataFrame, member: str | None = None) -> DataFrame:
        """Add `preds`, an array with one finite, non-negative prediction per ensemble member."""


class Member(NamedTuple):
    """An ensemble member: one GBT model and its training row count."""

    trees: GBTRegressionModel
    rows: int


@dataclass(frozen=True)
class MeterModel:
    """A meter's final model, or an ensemble of its models, with a shared input spec."""

    inputs: InputSpec
    members: Sequence[Member]

    @property
    def tree_count(self) -> int:
        """The number of trees in the first member."""
        return self.members[0].trees.getNumTrees

    @property
    def fitted_rows(self) -> int:
        """The training row count of the first member."""
        return self.members[0].rows

    def select(self, members: slice) -> Self:
        """Return a copy of the model with only the given slice of members."""
        return replace(self, members=self.members[members])

    def predict(self, features: DataFrame, member: str | None = None) -> DataFrame:
        """Add `preds`, an array with one finite, non-negative prediction per ensemble member.

        Floor areas are rebucketed with the model's size limits, overriding any existing size class.
        If given, `member` names a column with the member index to score; other entries are null.
        """
        if "square_feet" in features.columns:
            features = with_size_class(features, self.inputs.size_limits)
        is_small = (
            sum(trees.totalNumNodes for trees, _ in self.members) <= MAX_COLUMNAR_NODES
        )
        scored_df = (
            self._by_columns(features, member)
            if is_small
            else self._by_vectors(features)
        )
        pred_exprs = []
        for index in range(len(self.members)):
            condition = f"{quote_identifier(member)} = {index}" if member else "true"
            pred_exprs.append(
                f"if({condition}, greatest(expm1(_logs[{index}]), 0D), null)"
            )
        feature_cols = map(quote_identifier, features.columns)
        return scored_df.selectExpr(
            *feature_cols, f"array({', '.join(pred_exprs)}) as preds"
        )

    def importances(self, spark: SparkSession) -> list[float]:
        """Return the first member's feature importances as fractions of squared loss reduction."""
        splits = self._nodes(spark).query("input >= 0")
        # The first tree fits the label directly. Later trees fit twice the residual and are scaled
        # by the step size s, so the loss reduction is s * (1 - s) times the recorded gain.
        step_size = self.members[0].trees.getStepSize()
        reductions = splits["gain"] * np.where(
            splits["tree"] == 0, 1, step_size * (1 - step_size)
        )
        totals = np.bincount(splits["input"], reductions, len(self.inputs.names))
        return (totals / (totals.sum() or 1.0)).tolist()

    def losses(self, examples: DataFrame) -> DataFrame:
        """Return the first member's mean squared error (`loss`) for each number of `rounds`.

        Each tree is evaluated once. Staged predictions are clipped at zero, like final ones.
        """
        trees = weighted_trees(self.members[0].trees)
        level_counts = self.inputs.level_counts

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sse, total_weight = np.zeros((2, len(trees)))
            for batch in batches:
                inputs = expanded_inputs(batch.columns[2:], level_counts)
                labels = batch["label"].to_numpy()
                weights = batch["weight"].to_numpy()
                preds = 0.0
                for index, tree in enumerate(trees):
                    preds = preds + leaf_values(tree, inputs)
                    sse[index] += weights @ (np.maximum(preds, 0) - labels) ** 2
                total_weight += weights.sum()
            rounds = np.arange(1, len(sse) + 1, dtype=np.int32)
            yield pa.record_batch(
                {"rounds": rounds, "squares": sse, "weight": total_weight}
            )

        partial_df = examples.select(
            "label", "weight", *self.inputs.compact_columns()
        ).mapInArrow(sum_squared_errors, "rounds int, squares double, weight double")
        return summarize(
            partial_df, ["rounds"], loss="try_divide(sum(squares), sum(weight))"
        )

    def _by_columns(self, features: DataFrame, member: str | None = None) -> DataFrame:
        """Add `_logs`, each member's ln(1 + prediction), using a vectorized Arrow UDF."""
        members = [weighted_trees(trees) for trees, _ in self.members]
        level_counts = self.inputs.level_counts

        @F.arrow_udf("array<double>")
        def log_predictions(*arrays: pa.Array) -> pa.Array:
            columns = list(map(np.asarray, arrays))
            preds = np.zeros((len(arrays[0]), len(members)))
            member_indices = columns.pop() if member else None
            for index, trees in enumerate(members):
                rows = (
                    np.flatnonzero(member_indices == index) if member else slice(None)
                )
                inputs = expanded_inputs(
                    [column[rows] for column in columns], level_counts
                )
                preds[rows, index] = sum(leaf_values(tree, inputs) for tree in trees)
            offsets = np.arange(0, preds.size + 1, len(members), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, preds.ravel())

        udf_args = self.inputs.compact_columns() + (
            [F.col(quote_identifier(member))] if member else []
        )
        return features.withColumn("_logs", log_predictions(*udf_args))

    def _by_vectors(self, features: DataFrame) -> DataFrame:
        """Add `_logs`, each member's ln(1 + prediction), using MLlib's row-by-row transform."""
        scored_df = self.inputs.with_vector(features)
        log_cols = []
        for index, (trees, _) in enumerate(self.members):
            log_cols.append(f"_log_{index}")
            scored_df = trees.transform(scored_df).withColumnRenamed(
                "prediction", log_cols[-1]
            )
        return scored_df.withColumn("_logs", F.array(*log_cols))

    def _nodes(self, spark: SparkSession) -> pd.DataFrame:
        """Return the first member's tree nodes in pre-order, read from the saved MLlib model."""
        path = scratch_path(spark, "trees")
        self.members[0].trees.write().session(spark).save(path)
        nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
            "treeID as tree",
            "nodeData.id",
            "nodeData.split.featureIndex as input",
            "nodeData.gain * nodeData.impurityStats[0] as gain",
            "nodeData.prediction as value",
        )
        return nodes_df.toArrow().to_pandas().sort_values(["tree", "id"])


Models = Mapping[int, MeterModel]
Forecasters = Mapping[int, Forecaster]
