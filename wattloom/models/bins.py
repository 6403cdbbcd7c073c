"""Feature binning and distributed histogram aggregation for training trees on packed examples."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.models.coded import Layout, Pack, build_layout, read_packs
from wattloom.models.inputs import InputSpec
from wattloom.models.packs import PACK_SCHEMA
from wattloom.models.trees import Tree, get_leaf_values
from wattloom.operators.frames import summarize

# Matches the default `maxBins` of MLlib's decision trees.
MAX_BINS = 32

_MAX_PAIRS_PER_EXAMPLE = 8


def value_counts(packs: DataFrame, inputs: InputSpec) -> DataFrame:
    """Count `rows` per `block`, numeric feature index (`input`) and `value`."""
    layout = build_layout(inputs)
    num_numeric = len(inputs.numeric)

    def count_values(
        block: np.int32, index: int, column: np.ndarray, weights: np.ndarray
    ) -> pa.Table:
        values, codes = np.unique(column, return_inverse=True)
        keys = {
            "block": np.full(len(values), block),
            "input": np.full(len(values), index, "int32"),
        }
        return pa.table(
            {
                **keys,
                "value": values,
                "rows": np.bincount(codes, weights).astype("int64"),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack, block in _read_packs_with_blocks(batches, layout):
            tables = []
            for columns, codes in pack.groups:
                weights = np.bincount(codes, pack.weights)
                tables += [
                    count_values(block, i, columns[i], weights)
                    for i in columns
                    if i < num_numeric
                ]
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    schema = "block int, input int, value double, rows bigint"
    counts = packs.select("block", "arrays").mapInArrow(count_partition, schema)
    return summarize(counts, ["block", "input", "value"], rows="sum(rows)")


@dataclass(frozen=True)
class Bins:
    """Bin thresholds for each numeric feature. Categorical features use one bin per level."""

    inputs: InputSpec
    thresholds: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, counts: DataFrame, inputs: InputSpec) -> Self:
        """Fit approximately equal-frequency bins from the exact `value_counts`."""
        totals = summarize(counts, ["input", "value"], rows="sum(rows)")
        thresholds_df = totals.groupBy("input").applyInArrow(
            _compute_thresholds, "input int, cuts array<double>"
        )
        return cls(
            inputs, [thresholds for _, thresholds in sorted(thresholds_df.collect())]
        )

    @property
    def sizes(self) -> list[int]:
        """The number of bins per feature, with numeric features before categorical ones."""
        return [
            count + 1
            for count in (*map(len, self.thresholds), *self.inputs.level_counts)
        ]

    @property
    def limits(self) -> list[np.ndarray]:
        """The inclusive upper bound of every bin but the last, per feature in `sizes` order."""
        return [
            *map(np.array, self.thresholds),
            *map(np.arange, self.inputs.level_counts),
        ]


class Residuals(NamedTuple):
    """One fit's residuals: stored targets minus predictions of `trees`, in blocks 0 to `last_block`."""

    last_block: int
    trees: Sequence[Tree]


class Level(NamedTuple):
    """One fit's histogram request: the residuals to sum per tree leaf and `Bins.limits` bin."""

    residuals: Residuals
    limits: Sequence[np.ndarray]
    tree: Tree


def with_residual_targets(
    packs: DataFrame, inputs: InputSpec, fits: Sequence[Residuals]
) -> DataFrame:
    """Replace each pack's targets with a residual matrix that has one row per fit."""
    layout = build_layout(inputs)

    def replace_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack, block in _read_packs_with_blocks(batches, layout):
            targets = np.zeros((len(fits), len(pack.weights)))
            for fit_id, residuals in _compute_residuals(
                pack, block, dict(enumerate(fits))
            ):
                targets[fit_id] = residuals
            yield pack._replace(targets=targets).stored().append_column(
                "block", pa.array([block])
            )

    return packs.mapInArrow(replace_targets, f"{PACK_SCHEMA}, block int")


def histograms(
    packs: DataFrame, inputs: InputSpec, levels: Mapping[int, Level]
) -> dict[int, np.ndarray]:
    """Return the total weight and weighted residual sum per leaf and bin, keyed by fit id.

    All fits share a single scan. The bins of all features are concatenated into one array, and the
    driver collects only one such array per task and fit.
    """
    layout = build_layout(inputs)
    fits = {fit_id: level.residuals for fit_id, level in levels.items()}
    num_leaves = {
        fit_id: len(get_leaf_values(level.tree)) for fit_id, level in levels.items()
    }

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {
            fit_id: [
                np.zeros((len(limits) + 1) * num_leaves[fit_id], complex)
                for limits in level.limits
            ]
            for fit_id, level in levels.items()
        }
        for pack, block in _read_packs_with_blocks(batches, layout):
            # Use complex numbers to sum weights (real) and weighted residuals (imaginary) in one pass.
            stats = pack.weights.astype(complex)
            get_leaf_ids = cache(pack.leaf_numbers)
            for fit_id, residuals in _compute_residuals(pack, block, fits):
                stats.imag, leaf_ids = pack.weights * residuals, get_leaf_ids(
                    levels[fit_id].tree
                )
                for group in pack.groups:
                    codes, leaves, totals = _sum_by_code_and_leaf(
                        group.codes, leaf_ids, stats, num_leaves[fit_id]
                    )
                    for feature, values in group.columns.items():
                        bins = levels[fit_id].limits[feature].searchsorted(values)
                        np.add.at(
                            sums[fit_id][feature],
                            (bins * num_leaves[fit_id]).take(codes) + leaves,
                            totals,
                        )
        yield pa.record_batch(
            {"sums": [[np.concatenate(sums[fit_id]).tobytes() for fit_id in levels]]}
        )

    partials = packs.mapInArrow(aggregate_partition, "sums array<binary>").collect()
    histograms_by_fit = {}
    for i, fit_id in enumerate(levels):
        total = sum(np.frombuffer(partial.sums[i], complex) for partial in partials)
        by_leaf = total.reshape(-1, num_leaves[fit_id]).T
        histograms_by_fit[fit_id] = np.stack([by_leaf.real, by_leaf.imag], axis=1)
    return histograms_by_fit


def _read_packs_with_blocks(
    batches: Iterator[pa.RecordBatch], layout: Layout
) -> Iterator[tuple[Pack, np.int32]]:
    for batch in batches:
        yield from zip(read_packs([batch], layout), batch["block"].to_numpy())


def _compute_residuals(
    pack: Pack, block: np.int32, fits: Mapping[int, Residuals]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the residuals of each fit that trains on this block, evaluating identical trees once."""
    predict = cache(
        lambda tree: np.take(get_leaf_values(tree), pack.leaf_numbers(tree))
    )
    for fit_id, (last_block, trees) in fits.items():
        if block <= last_block:
            targets = pack.targets if pack.targets.ndim == 1 else pack.targets[fit_id]
            yield fit_id, targets - sum(map(predict, trees))


def _sum_by_code_and_leaf(
    codes: np.ndarray, leaf_ids: np.ndarray, stats: np.ndarray, num_leaves: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum `stats` by (code, leaf), or return the inputs as is if there are too many possible pairs."""
    num_pairs = (codes.max() + 1) * num_leaves
    if num_pairs > _MAX_PAIRS_PER_EXAMPLE * len(codes):
        return codes, leaf_ids, stats
    totals = np.zeros(num_pairs, complex)
    np.add.at(totals, codes * num_leaves + leaf_ids, stats)
    nonempty_pairs = np.flatnonzero(totals.real > 0)
    return *np.divmod(nonempty_pairs, num_leaves), totals[nonempty_pairs]


def _compute_thresholds(counts: pa.Table) -> pa.Table:
    """Compute one feature's bin thresholds as the midpoints between consecutive distinct values.

    With more than `MAX_BINS` values, keep only one distinct midpoint near each quantile.
    """
    counts = counts.sort_by("value")
    values = counts["value"].to_numpy()
    weights = counts["rows"].to_numpy()
    split_indices = np.arange(1, MAX_BINS)
    if len(values) > MAX_BINS:
        nearest = np.searchsorted(
            weights.cumsum() - weights / 2,
            split_indices * weights.sum() / MAX_BINS,
            "right",
        )
        split_indices += np.maximum.accumulate(np.maximum(nearest - split_indices, 0))
    split_indices = split_indices[split_indices < len(values)]
    thresholds = (values[split_indices - 1] + values[split_indices]) / 2
    return pa.table({"input": counts["input"][:1], "cuts": [thresholds]})
