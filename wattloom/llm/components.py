"""Connected components for graphs of any size, with a bounded number of edges per task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.operators.frames import summarize
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialize

EDGES_SCHEMA = "id long, root long"


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each `id` to `root`, the minimum id in its component. Roots themselves are omitted.

    `edges` has two id columns, in either order. Self-loops, duplicates and nulls are ignored.

    Following Kiveris et al. (2014), two steps alternate until every component is a star. Edges are
    partitioned by their larger endpoint and contracted within each task; then each edge is
    redirected to the minimum neighbour of its smaller endpoint (pointer jumping). Neither step
    adds edges or shuffles all of a star centre's edges to one task.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    links = pairs.selectExpr("greatest(a, b) as id", "least(a, b) as root").distinct()
    links = materialize(links, "edges")
    n_partitions = links.count() // edges_per_task + 1
    # Partition by both endpoints first to avoid skew from high-degree nodes. After this round, an
    # id has at most one edge per task.
    partitioned = links.repartition(n_partitions, "id", "root")
    while True:
        links = materialize(
            partitioned.mapInArrow(_contract_edges, EDGES_SCHEMA), "stars"
        )
        min_roots = summarize(links, ["id"], onward="min(root)", roots="count(*)")
        jumps = lookup(links, min_roots.selectExpr("id as root", "onward"), ["root"])
        chains = jumps.filter("onward is not null")
        multi_root = min_roots.filter("roots > 1")
        if chains.select("id").union(multi_root.select("id")).isEmpty():
            return links
        partitioned = jumps.selectExpr(
            "id", "coalesce(onward, root) as root"
        ).repartition(n_partitions, "id")


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge `edges`, of shape (2, n), into `roots` and return each node's component minimum."""
    while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to its local component's minimum node."""
    endpoints = [np.stack([batch["id"], batch["root"]]) for batch in batches]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints).astype(np.int64), return_inverse=True)
    roots = merge_roots(np.arange(len(nodes)), edges)
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch({"id": nodes[is_non_root], "root": nodes[roots][is_non_root]})
