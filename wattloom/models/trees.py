"""Fitted decision trees as plain Python values, with vectorized NumPy scoring."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import GBTRegressionModel

_NODE_PATTERN = re.compile(
    r"^ *(?:If \(feature (\d+) <= (\S+)\)|Predict: (\S+))$", re.MULTILINE
)


class Split(NamedTuple):
    """A split node: rows go to `low` if the feature at index `input` <= `threshold`, else `high`."""

    input: int
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | float


def weighted_trees(model: GBTRegressionModel) -> list[Tree]:
    """Extract the model's trees, scaling leaves by tree weight so outputs sum to the prediction.

    MLlib's debug string lists the nodes in pre-order, with values at full precision.
    """
    nodes = _NODE_PATTERN.findall(model.toDebugString)
    if len(nodes) != model.totalNumNodes:
        raise ValueError(
            f"could read only {len(nodes)} of {model.totalNumNodes} tree nodes"
        )
    node_iter = iter(nodes)
    return [_parse_tree(node_iter, weight) for weight in model.treeWeights]


def leaf_values(tree: Tree, inputs: Sequence[np.ndarray]) -> np.ndarray | float:
    """Return the value of the leaf that each row reaches."""
    return np.take(get_leaf_values(tree), leaf_numbers(tree, inputs))


def get_leaf_values(tree: Tree) -> list[float]:
    """Return all leaf values in depth-first order, visiting `low` before `high`."""
    return (
        [tree]
        if isinstance(tree, float)
        else get_leaf_values(tree.low) + get_leaf_values(tree.high)
    )


def leaf_numbers(tree: Tree, inputs: Sequence[np.ndarray]) -> np.ndarray | np.integer:
    """Return each row's leaf index, in `get_leaf_values` order.

    Arithmetic on small integers is several times faster than selecting between floats.
    """
    num_leaves = len(get_leaf_values(tree))
    return _leaf_indices(
        tree, inputs, iter(np.arange(num_leaves, dtype=np.min_scalar_type(num_leaves)))
    )


def _leaf_indices(
    tree: Tree, inputs: Sequence[np.ndarray], indices: Iterator[np.integer]
) -> np.ndarray | np.integer:
    if isinstance(tree, float):
        return next(indices)
    low = _leaf_indices(tree.low, inputs, indices)
    high = _leaf_indices(tree.high, inputs, indices)
    return high - (inputs[tree.input] <= tree.threshold) * (high - low)


def _parse_tree(nodes: Iterator[tuple[str, str, str]], weight: float) -> Tree:
    feature_index, threshold, leaf_value = next(nodes)
    if leaf_value:
        return weight * float(leaf_value)
    low = _parse_tree(nodes, weight)
    return Split(int(feature_index), float(threshold), low, _parse_tree(nodes, weight))
