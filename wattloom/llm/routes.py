"""Distributed shortest-path search over many arbitrarily long chains of parts.

Each part has a set of weighted state transitions. Transitions compose by min-plus matrix
multiplication, so bounded groups of parts are merged recursively until a chain fits in one task.
The shortest path is then solved at the top level and propagated back down through each level.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialize

TRANSITIONS_TYPE = "array<struct<before string, after string, cost long>>"

# A path's state sequence, including the initial state, and its total cost.
_StatePath = tuple[tuple[str, ...], int]


def find_shortest_paths(
    parts: DataFrame, start: str, end: str, parts_per_task: int
) -> DataFrame:
    """Return the states `before` and `after` each part on its chain's shortest start-to-end path.

    `parts` is a materialized table of `chain`, `part` (zero-based) and `crossings` (transitions in
    priority order). Ties go to the path with the higher-priority transition where they diverge.
    """
    grouped = parts.selectExpr("*", f"part div {parts_per_task} as parent")
    key_schema = f"chain {parts.schema['chain'].dataType.simpleString()}, part long"
    if grouped.filter("parent > 0").isEmpty():
        with_endpoints = grouped.withColumns(
            {"before": F.lit(start), "after": F.lit(end)}
        )
    else:
        merged = grouped.groupBy("chain", "parent").applyInArrow(
            _merge_transitions, f"{key_schema}, crossings {TRANSITIONS_TYPE}"
        )
        parent_paths = find_shortest_paths(
            materialize(merged, "crossings"), start, end, parts_per_task
        )
        with_endpoints = lookup(
            grouped,
            parent_paths.withColumnRenamed("part", "parent"),
            ["chain", "parent"],
        )
    by_parent = with_endpoints.groupBy("chain", "parent")
    return by_parent.applyInArrow(
        _resolve_states, f"{key_schema}, before string, after string"
    )


def _merge_transitions(parts: pa.Table) -> pa.Table:
    transitions_by_part = parts.sort_by("part")["crossings"].to_pylist()
    merged = [
        {"before": state, "after": states[-1], "cost": cost}
        for state in sorted(
            {transition["before"] for transition in transitions_by_part[0]}
        )
        for states, cost in _shortest_paths_from(state, transitions_by_part)
    ]
    keys = {"chain": parts["chain"][:1], "part": parts["parent"][:1]}
    return pa.table(keys | {"crossings": pa.array([merged], parts["crossings"].type)})


def _resolve_states(parts: pa.Table) -> pa.Table:
    parts = parts.sort_by("part")
    paths = _shortest_paths_from(
        parts["before"][0].as_py(), parts["crossings"].to_pylist()
    )
    [states] = (
        states for states, _ in paths if states[-1] == parts["after"][0].as_py()
    )
    keys = {name: parts[name] for name in ("chain", "part")}
    return pa.table(keys | {"before": states[:-1], "after": states[1:]})


def _shortest_paths_from(
    start: str, parts: Iterable[Sequence[dict]]
) -> list[_StatePath]:
    """Return the shortest path to each reachable state, in priority order."""
    paths = [((start,), 0)]
    for transitions in parts:
        best = {}
        for states, cost in paths:
            for transition in (t for t in transitions if t["before"] == states[-1]):
                next_state, total = transition["after"], cost + transition["cost"]
                if next_state not in best or total < best[next_state][1]:
                    best.pop(next_state, None)
                    best[next_state] = states, total
        paths = [
            ((*states, next_state), total)
            for next_state, (states, total) in best.items()
        ]
    return paths
