"""Connected components of a similarity graph within known groups, without materializing pairs.

Each task searches a tile of bounded size and emits at most one edge per member. A group too large
for one tile is split into blocks, with a few members replicated to every block so that their
components can merge. Only members still outside the group's main component are then compared with
the other blocks. A huge cluster of near duplicates therefore takes linear work, and no connection
is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import rebatch_by_group
from wattloom.llm.components import EDGES_SCHEMA, connected_components
from wattloom.llm.ragged import slice_by_size, find_sorted, list_sums
from wattloom.operators.frames import summarize
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialize

# Returns a mask of the row pairs (left[n], right[n]) that are linked. Equal left indices are adjacent.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_SHARED_MEMBERS = 8
_TILE_KEYS = ("group", "block", "other_block")


def linked_components(
    members: DataFrame,
    test_for: Callable[[pa.RecordBatch], PairPredicate],
    block_weight: int,
) -> DataFrame:
    """Return the `connected_components` of the links between members of the same group.

    `members` has `group`, `id`, the member's `weight`, `group_size`, `group_weight`, and any columns
    that `test_for` needs to build a symmetric predicate for a batch of rows. An id can belong to
    many groups. A block's total weight is about `block_weight`, and a tile holds one or two blocks.
    """

    def build_spanning_forests(tiles: DataFrame) -> DataFrame:
        tiles = tiles.drop("group_size", "group_weight")
        ordered = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "id")
        return ordered.mapInArrow(
            partial(_find_spanning_edges, test_for, block_weight), EDGES_SCHEMA
        )

    members = materialize(members, "members")
    roots = connected_components(
        build_spanning_forests(_build_intra_block_tiles(members, block_weight))
    )
    oversized = members.filter(F.col("group_weight") > block_weight)
    if oversized.isEmpty():
        return roots
    labeled = lookup(oversized, roots, ["id"]).withColumn(
        "root", F.coalesce("root", "id")
    )
    return connected_components(
        roots.union(
            build_spanning_forests(_build_cross_block_tiles(labeled, block_weight))
        )
    )


def _build_intra_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    num_blocks = F.ceil(F.col("group_weight") / block_weight)
    is_shared = F.pmod(F.xxhash64("id", "group"), F.col("group_size")) < _SHARED_MEMBERS
    own_block = F.array(F.pmod(F.xxhash64("id"), num_blocks))
    all_blocks = F.sequence(F.lit(0), num_blocks - 1)
    assigned = members.withColumn(
        "block", F.explode(F.when(is_shared, all_blocks).otherwise(own_block))
    )
    return assigned.withColumns({"other_block": F.col("block"), "root": F.col("id")})


def _build_cross_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that pair each block outside the main component with every block in its group."""
    components = summarize(members, ["group", "root"], weight="sum(weight)")
    block_plans = summarize(
        components,
        ["group"],
        main_root="max(struct(weight, root)).root",
        inner_blocks=f"ceil(max(weight) / {block_weight})",
        outer_blocks=f"ceil((sum(weight) - max(weight)) / {block_weight})",
    )
    joined = lookup(members, block_plans.filter("outer_blocks > 0"), ["group"], "inner")
    in_main = F.expr("root = main_root")
    num_inner = F.col("inner_blocks")
    num_outer = F.col("outer_blocks")
    id_hash = F.xxhash64("id")
    own_block = F.when(in_main, num_outer + F.pmod(id_hash, num_inner)).otherwise(
        F.pmod(id_hash, num_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_main, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return joined.withColumn("partner", F.explode(paired_blocks)).select(
        *members.columns,
        F.least(own_block, F.col("partner")).alias("block"),
        F.greatest(own_block, F.col("partner")).alias("other_block"),
    )


def _find_spanning_edges(
    test_for: Callable[[pa.RecordBatch], PairPredicate],
    weight: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
        for tile_slice in slice_by_size(
            list_sums(batch["weight"].to_numpy(), offsets), weight
        ):
            bounds = offsets[tile_slice.start : tile_slice.stop + 1]
            rows = batch[bounds[0] : bounds[-1]]
            ids = rows["id"].to_numpy()
            root_ids = ids[
                _span(test_for(rows), rows["root"].to_numpy(), bounds - bounds[0])
            ]
            yield pa.record_batch(
                {"id": ids[ids != root_ids], "root": root_ids[ids != root_ids]}
            )


def _span(
    is_linked: PairPredicate, roots: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Map each row to the index of the first row of its connected component within the tile."""
    # Fast path: test every tile's first member against the others at once, which resolves most tiles.
    sizes = np.diff(offsets)
    labels = np.arange(offsets[-1])
    tile_starts = np.repeat(offsets[:-1], sizes)
    other_rows = np.flatnonzero(labels != tile_starts)
    matches = other_rows[is_linked(tile_starts[other_rows], other_rows)]
    labels[matches] = tile_starts[matches]
    unmatched_counts = list_sums(labels != tile_starts, offsets, np.int64)
    for tile in np.flatnonzero((unmatched_counts > 0) & (sizes > 2)):
        for component in _iter_components(
            is_linked, roots, np.arange(offsets[tile], offsets[tile + 1])
        ):
            labels[component] = component[0]
    return labels


def _iter_components(
    is_linked: PairPredicate, roots: np.ndarray, unvisited: np.ndarray
) -> Iterator[list[int]]:
    """Yield components by breadth-first search, testing each row only against unvisited rows."""
    while len(unvisited):
        component, cursor, reached = [], 0, unvisited[:1]
        while True:
            if len(reached):
                # Rows that share a root with a newly reached row are already connected, so skip their test.
                shares_root = (
                    find_sorted(np.sort(roots[reached]), roots[unvisited]) >= 0
                )
                component += unvisited[shares_root].tolist()
                unvisited = unvisited[~shares_root]
            if cursor == len(component) or not len(unvisited):
                break
            reached = unvisited[
                is_linked(np.full(len(unvisited), component[cursor]), unvisited)
            ]
            cursor += 1
        yield component
