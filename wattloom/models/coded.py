"""Dictionary-encoded batches of examples (packs) for training and evaluating trees.

Many examples share the same site-hour, age or building type. A pack stores each distinct
combination once, and examples reference it by code. A split is therefore evaluated once per
combination, and each example costs one lookup per column group. The encoding is lossless, so all
fits can share the same packs regardless of their bins.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.models.inputs import InputSpec
from wattloom.models.packs import PACK_SCHEMA, pack_arrays, unpack_arrays
from wattloom.models.trees import Tree, get_leaf_values
from wattloom.plans.encoding import CATEGORY_COLUMNS

EXAMPLES_PER_PACK = 60_000

# All other inputs are site-hour features and form group 0. Grouping only affects performance.
_GROUP_NUMBERS = {"age": 1, "primary_use": 2, "square_feet_profile": 2}
_MASK_BITS = 64


class Layout(NamedTuple):
    """Each group's indices into `compact_columns`, and the source of each model input.

    A source is a column index and, for a one-hot indicator, the index of its category level.
    """

    groups: Sequence[Sequence[int]]
    sources: Sequence[tuple[int, int | None]]


class ColumnGroup(NamedTuple):
    """Distinct value combinations in `columns`, keyed by column index, and each example's code."""

    columns: Mapping[int, np.ndarray]
    codes: np.ndarray


class Pack(NamedTuple):
    """A batch of encoded examples. `targets` holds their labels or one row of residuals per fit."""

    layout: Layout
    groups: Sequence[ColumnGroup]
    weights: np.ndarray
    targets: np.ndarray

    def stored(self) -> pa.RecordBatch:
        """Serialize the pack to a single `PACK_SCHEMA` row."""
        arrays = [_downcast(self.weights), self.targets]
        for columns, codes in self.groups:
            arrays += np.array(list(columns.values())), _downcast(codes)
        return pack_arrays(*arrays)

    def leaf_numbers(self, tree: Tree) -> np.ndarray:
        """Return each example's leaf index, in `get_leaf_values` order.

        Each column group yields a bitmask of reachable leaves. Their intersection is a single leaf.
        """
        n_leaves = len(get_leaf_values(tree))
        leaf_indices = np.zeros(len(self.weights), np.min_scalar_type(n_leaves))
        for offset in range(0, n_leaves, _MASK_BITS):
            mask = reduce(
                np.bitwise_and, (self._mask(tree, g, offset) for g in self.groups)
            )
            indices = np.bitwise_count(np.subtract(mask, 1)) + leaf_indices.dtype.type(
                offset
            )
            leaf_indices += indices * (mask != 0)
        return leaf_indices

    def predictions(self, trees: Sequence[Tree]) -> np.ndarray:
        """Return each example's leaf values summed over all trees."""
        values = (
            np.take(get_leaf_values(tree), self.leaf_numbers(tree)) for tree in trees
        )
        return sum(values, np.zeros(len(self.weights)))

    def _mask(
        self, tree: Tree, group: ColumnGroup, leaf_offset: int
    ) -> np.ndarray | np.uint64:
        leaf_bits = (
            np.uint64(1 << n if 0 <= n < _MASK_BITS else 0) for n in count(-leaf_offset)
        )

        def build_mask(node: Tree) -> np.ndarray | np.uint64:
            if isinstance(node, float):
                return next(leaf_bits)
            left_mask = build_mask(node.low)
            right_mask = build_mask(node.high)
            col_idx, level = self.layout.sources[node.input]
            if col_idx not in group.columns:
                return left_mask | right_mask
            values = (
                group.columns[col_idx]
                if level is None
                else group.columns[col_idx] == level
            )
            return np.where(values <= node.threshold, left_mask, right_mask)

        mask = build_mask(tree)
        return mask.take(group.codes) if mask.ndim else mask


def build_layout(inputs: InputSpec) -> Layout:
    """Build the column layout for one meter's packs."""
    groups = defaultdict(list)
    for col_idx, name in enumerate([*inputs.numeric, *CATEGORY_COLUMNS]):
        groups[_GROUP_NUMBERS.get(name, 0)].append(col_idx)
    sources = [(col_idx, None) for col_idx in range(len(inputs.numeric))]
    for col_idx, n_levels in enumerate(inputs.level_counts, len(inputs.numeric)):
        sources += [(col_idx, level + 1) for level in range(n_levels)]
    return Layout(list(groups.values()), sources)


def pack_examples(examples: DataFrame, inputs: InputSpec) -> DataFrame:
    """Encode examples into packs, each from one `block`, with at most one partition per core."""
    layout = build_layout(inputs)

    def build_pack(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        blocks, weights, labels, variances, *columns = map(np.asarray, table.columns)
        groups = [
            _dictionary_encode({i: columns[i] for i in group})
            for group in layout.groups
        ]
        row = Pack(layout, groups, weights, labels).stored()
        row = row.append_column("block", pa.array(blocks[:1]))
        return row.append_column("variances", pa.array([variances.tobytes()]))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for block in np.unique(blocks):
                buffers[block].append(batch.filter(blocks == block))
                if sum(map(len, buffers[block])) >= EXAMPLES_PER_PACK:
                    yield build_pack(buffers.pop(block))
        yield from map(build_pack, buffers.values())

    cores = examples.sparkSession.sparkContext.defaultParallelism
    df = examples.select(
        "block", "weight", "label", "variance", *inputs.compact_columns()
    )
    return df.coalesce(cores).mapInArrow(
        pack_batches, f"{PACK_SCHEMA}, block int, variances binary"
    )


def read_packs(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[Pack]:
    """Deserialize packs from Arrow record batches."""
    for weights, targets, *group_arrays in unpack_arrays(batches):
        groups = [
            ColumnGroup(dict(zip(col_indices, values)), codes.astype(np.intp))
            for col_indices, (values, codes) in zip(
                layout.groups, batched(group_arrays, 2)
            )
        ]
        yield Pack(layout, groups, weights, targets)


def score_packs(
    packs: DataFrame, inputs: InputSpec, trees: Sequence[Tree]
) -> DataFrame:
    """Score `pack_examples` output into one row per example, with `log_prediction` floored at 0."""
    layout = build_layout(inputs)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                read_packs([batch], layout),
                batch["block"].to_numpy(),
                batch["variances"],
            )
            for pack, block, variances in rows:
                yield pa.record_batch(
                    {
                        "block": np.full(len(pack.weights), block),
                        "weight": pack.weights.astype(np.int64),
                        "label": pack.targets,
                        "variance": np.frombuffer(variances.as_py()),
                        "log_prediction": np.maximum(pack.predictions(trees), 0),
                    }
                )

    schema = (
        "block int, weight bigint, label double, variance double, log_prediction double"
    )
    return packs.mapInArrow(score_batches, schema)


def _dictionary_encode(columns: Mapping[int, np.ndarray]) -> ColumnGroup:
    rows = np.ascontiguousarray(np.array(list(columns.values()), float).T)
    row_type = pa.binary(rows[0].nbytes)
    encoded = pa.Array.from_buffers(row_type, len(rows), [None, pa.py_buffer(rows)])
    encoded = encoded.dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = np.arange(len(rows))
    return ColumnGroup(dict(zip(columns, rows[unique_indices].T)), codes)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))
