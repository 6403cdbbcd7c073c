"""Filling nulls from other rows of the same group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wattloom.functions.sql import quote_identifier
from wattloom.operators.joins import lookup
from wattloom.operators.ordering import (
    SLICE,
    GroupOrder,
    unbounded_window,
    preceding_window,
    running_window,
)


def fill_nulls_in_order(
    frame: DataFrame,
    order: GroupOrder,
    forward: Sequence[str] = (),
    both_ways: Sequence[str] = (),
) -> DataFrame:
    """Give every null the last earlier value of its group, however far back.

    In the `both_ways` columns, a null with no earlier value takes the next later one. That is
    always the group's first value, so one sort serves both directions and all columns.
    To fill from later values only, pass `order.reversed()`.
    """
    columns = [*forward, *both_ways]
    so_far = running_window(order.within_slice)
    whole = unbounded_window(order.within_slice)
    rows = order.tag(frame).withColumns(
        {name: _last_non_null(name, so_far) for name in columns}
        | {f"_first_{name}": _first_non_null(name, whole) for name in both_ways}
    )
    if order.is_sliced:
        rows = rows.join(
            _slice_boundary_values(rows, order, forward, both_ways),
            order.slice_keys,
            "left",
        )

    def filled(name: str) -> str:
        sources = [
            s for s in (name, f"_seed_{name}", f"_first_{name}") if s in rows.columns
        ]
        if len(sources) == 1:
            return quote_identifier(name)
        return f"coalesce({', '.join(map(quote_identifier, sources))}) as {quote_identifier(name)}"

    return rows.selectExpr(*(filled(name) for name in frame.columns if name != SLICE))


def _slice_boundary_values(
    filled_within: DataFrame,
    order: GroupOrder,
    forward: Sequence[str],
    both_ways: Sequence[str],
) -> DataFrame:
    """The values that the leading nulls of each slice take from the other slices.

    After the fill within a slice, its last row holds both its last and its first values.
    """
    last_rows = (
        filled_within.filter(order.crowded)
        .withColumn("_followed", F.lead(F.lit(True), 1, False).over(order.within_slice))
        .filter("not _followed")
    )
    earlier = preceding_window(order.across_slices)
    everywhere = unbounded_window(order.across_slices)
    seeds = {name: _last_non_null(name, earlier) for name in (*forward, *both_ways)}
    for name in both_ways:
        seeds[name] = F.coalesce(
            seeds[name], _first_non_null(f"_first_{name}", everywhere)
        )
    named = (seed.alias(f"_seed_{name}") for name, seed in seeds.items())
    # A join infers that its keys are not null. Pushed into the scans of this side alone, that test
    # would keep the two sides from sharing their shuffles. It stops at a window function.
    keys = (
        F.first(quote_identifier(key)).over(everywhere).alias(key) for key in order.keys
    )
    return last_rows.select(*keys, SLICE, *named)


def _last_non_null(name: str, window: WindowSpec) -> Column:
    return F.expr(f"last({quote_identifier(name)}, true)").over(window)


def _first_non_null(name: str, window: WindowSpec) -> Column:
    return F.expr(f"first({quote_identifier(name)}, true)").over(window)


def fill_unique(
    frame: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    conflicts: str = "conflicts",
) -> DataFrame:
    """Fill a group's nulls in a column only if it has exactly one distinct value there.

    The added column `conflicts` names the columns in which the group has several.
    """
    agreed = unambiguous_values(frame, keys, columns, conflicts)
    renamed = agreed.withColumnsRenamed({name: f"_agreed_{name}" for name in columns})
    filled = {name: F.coalesce(name, f"_agreed_{name}") for name in columns}
    return (
        lookup(frame, renamed, keys)
        .withColumns(filled)
        .select(*frame.columns, conflicts)
    )


def unambiguous_values(
    frame: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    conflicts: str = "conflicts",
) -> DataFrame:
    """One row per group, with each column's only distinct value; null if it has none or several.

    The added column `conflicts` names the columns in which the group has several.
    """
    agreed = {name: F.min(name) == F.max(name) for name in columns}
    values = (F.when(agreed[name], F.min(name)).alias(name) for name in columns)
    disputed = F.array_compact(
        F.array(*(F.when(~agreed[name], name) for name in columns))
    )
    return frame.groupBy(*keys).agg(*values, disputed.alias(conflicts))
