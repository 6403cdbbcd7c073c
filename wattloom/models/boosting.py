"""Gradient boosting on packed examples, with one distributed scan per tree level across all fits.

Binning, gains, tree constraints and step sizes follow MLlib, and the result is an MLlib model.
Unlike in MLlib, thresholds are computed from all examples rather than a sample, and feature
subsampling uses a different random number generator.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.random import Generator, default_rng
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from wattloom.concurrency import map_concurrently
from wattloom.models.bins import (
    Bins,
    Level,
    Residuals,
    histograms,
    with_residual_targets,
)
from wattloom.models.settings import BoostingSettings
from wattloom.models.trees import Split, Tree
from wattloom.operators.frames import small_frame
from wattloom.sources import filesystem
from wattloom.sources.workspace import scratch_path

# Each scan evaluates all trees added since the last residual checkpoint, so cap their number.
TREES_PER_CHECKPOINT = 10

# Treat near-equal gains as ties and pick the first feature, regardless of summation order.
_GAIN_TIE_RATIO = 1 - 1e-9
_GAIN_EPSILON = 1e-18

_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""
_TREE_METADATA_SCHEMA = "_1 int, _2 string, _3 double"


@dataclass(eq=False)
class _Node:
    """A tree node with its row count and target sum (`total`). Values <= `threshold` go left."""

    rows: float = 1.0
    total: float = 0.0
    input: int = -1
    threshold: float = 0.0
    gain: float = -1.0
    children: Sequence["_Node"] = ()

    def walk(self) -> Iterator["_Node"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def as_tree(self, weight: float) -> Tree:
        if not self.children:
            return weight * self.total / self.rows
        return Split(
            self.input, self.threshold, *(c.as_tree(weight) for c in self.children)
        )


class PackedFit(NamedTuple):
    """Specification of a model to fit on the packs of blocks 0 to `last_block`."""

    last_block: int
    bins: Bins
    settings: BoostingSettings


class _TreeGrower:
    """Grows one fit's trees by level. The last tree is incomplete while `growing` is non-empty."""

    def __init__(self, fit: PackedFit):
        self.last_block, self.bins, self.settings = fit
        self.draws = default_rng(self.settings.seed % 2**64)
        self.weights = _tree_weights(self.settings)
        self.roots = []
        self.growing = set()
        self.depth = 0

    def plant(self) -> None:
        if len(self.roots) < self.settings.rounds:
            self.roots.append(root := _Node())
            self.growing, self.depth = {root}, 0

    def residuals(self, trees: slice) -> Residuals:
        weighted_trees = map(_Node.as_tree, self.roots[trees], self.weights[trees])
        return Residuals(self.last_block, list(weighted_trees))

    def level(self, prior_trees: slice) -> Level:
        return Level(
            self.residuals(prior_trees), self.bins.limits, self.roots[-1].as_tree(1.0)
        )

    def deepen(self, histogram: np.ndarray) -> None:
        # Each tree after the first fits the gradient, which is twice the residual.
        scale = [[1], [2 if len(self.roots) > 1 else 1]]
        leaves = [node for node in self.roots[-1].walk() if not node.children]
        for leaf, sums in zip(leaves, histogram * scale):
            leaf.rows, leaf.total = sums[:, : self.bins.sizes[0]].sum(axis=1).tolist()
            if leaf in self.growing and self.depth < self.settings.depth:
                _split_leaf(leaf, sums, self.bins, self.settings, self.draws)
        self.depth += 1
        children = {child for leaf in self.growing for child in leaf.children}
        self.growing = children if self.depth < self.settings.depth else set()


def fit_boosted_trees(
    packs: DataFrame, fits: Sequence[PackedFit]
) -> list[GBTRegressionModel]:
    """Train one boosted model per fit on a single meter's packs, which should be cached.

    The fits run in lockstep, so each scan reads and unpacks the examples once for all of them.
    """
    spark = packs.sparkSession
    inputs = fits[0].bins.inputs
    growers = list(map(_TreeGrower, fits))
    last_checkpoint = 0
    for iteration in range(max(fit.settings.rounds for fit in fits)):
        if iteration - last_checkpoint == TREES_PER_CHECKPOINT:
            residuals = [
                grower.residuals(slice(last_checkpoint, iteration))
                for grower in growers
            ]
            packs, last_checkpoint = (
                with_residual_targets(packs, inputs, residuals).checkpoint(),
                iteration,
            )
        for grower in growers:
            grower.plant()
        recent_trees = slice(last_checkpoint, iteration)
        while levels := {
            i: g.level(recent_trees) for i, g in enumerate(growers) if g.growing
        }:
            for fit_index, histogram in histograms(packs, inputs, levels).items():
                growers[fit_index].deepen(histogram)

    def build_model(grower: _TreeGrower) -> GBTRegressionModel:
        return _to_mllib_model(spark, grower.roots, len(inputs.names), grower.settings)

    return map_concurrently(spark, build_model, growers)


def _tree_weights(settings: BoostingSettings) -> list[float]:
    return [1.0] + [settings.learning_rate / 2] * (settings.rounds - 1)


def _split_leaf(
    leaf: _Node,
    sums: np.ndarray,
    bins: Bins,
    settings: BoostingSettings,
    rng: Generator,
) -> None:
    """Split a leaf in place on the valid candidate with the largest variance reduction, if any."""
    parent = np.array([[leaf.rows], [leaf.total]])
    columns = np.split(sums, np.cumsum(bins.sizes[:-1]), axis=1)
    n_numeric = len(bins.thresholds)
    by_input = [column.cumsum(axis=1)[:, :-1] for column in columns[:n_numeric]]
    by_input += [
        parent - level[:, None] for col in columns[n_numeric:] for level in col.T[1:]
    ]
    input_indices = np.repeat(
        np.arange(len(by_input)), [stats.shape[1] for stats in by_input]
    )
    is_sampled = rng.permutation(len(by_input)) < math.ceil(
        settings.input_share * len(by_input)
    )
    left = np.hstack(by_input)
    right = parent - left
    is_valid = is_sampled[input_indices] & (
        np.minimum(left[0], right[0]) >= settings.min_leaf_rows
    )
    mean_diffs = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = is_valid * left[0] * right[0] * (mean_diffs / leaf.rows) ** 2
    if gains.max() <= _GAIN_EPSILON:
        return
    best_split = np.argmax(gains >= _GAIN_TIE_RATIO * gains.max())
    leaf.input, leaf.gain = int(input_indices[best_split]), float(gains[best_split])
    split_bin = int(best_split - np.searchsorted(input_indices, leaf.input))
    leaf.threshold = (
        bins.thresholds[leaf.input][split_bin] if leaf.input < n_numeric else 0.5
    )
    leaf.children = [_Node(*side[:, best_split].tolist()) for side in (left, right)]


def _to_mllib_model(
    spark: SparkSession, roots: Sequence[_Node], width: int, settings: BoostingSettings
) -> GBTRegressionModel:
    """Save the trees in MLlib's format and reload them, the only way it accepts prebuilt trees."""

    def build_metadata(name: str, params: dict, **extra: int) -> str:
        identity = {"class": f"org.apache.spark.ml.regression.{name}", "uid": name}
        origin = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            {**identity, **origin, "paramMap": params, "defaultParamMap": {}, **extra}
        )

    tree_params = {"impurity": "variance", "maxDepth": settings.depth}
    gbt_params = {"maxIter": settings.rounds, "stepSize": settings.learning_rate / 2}
    tree_metadata = build_metadata("DecisionTreeRegressionModel", tree_params)
    tree_rows = [
        (i, tree_metadata, weight) for i, weight in enumerate(_tree_weights(settings))
    ]
    node_rows = [
        (i, node) for i, root in enumerate(roots) for node in _serialize_nodes(root)
    ]
    path = scratch_path(spark, "trees")
    tables = {
        f"{path}/treesMetadata": small_frame(spark, tree_rows, _TREE_METADATA_SCHEMA),
        f"{path}/data": small_frame(spark, node_rows, _NODE_SCHEMA),
    }
    map_concurrently(
        spark, lambda dest: tables[dest].coalesce(1).write.parquet(dest), tables
    )
    metadata = build_metadata(
        "GBTRegressionModel",
        tree_params | gbt_params,
        numFeatures=width,
        numTrees=len(roots),
    )
    filesystem.write_text(spark, f"{path}/metadata/part-00000", metadata)
    return GBTRegressionModel.read().session(spark).load(path)


def _serialize_nodes(root: _Node) -> Iterator[tuple]:
    """Yield MLlib node records in pre-order. Variance is NaN as sums of squares are not tracked."""
    node_ids = {node: node_id for node_id, node in enumerate(root.walk())}
    for node, node_id in node_ids.items():
        stats = node.total / node.rows, math.nan, [node.rows, node.total, math.nan]
        child_ids = [node_ids[child] for child in node.children] or [-1, -1]
        split = node.input, [node.threshold] if node.children else [], -1
        yield node_id, *stats, int(node.rows), node.gain, *child_ids, split
