"""Expanding-window cross-validation folds over ordered groups.

The end of each group is split into `folds` equal-sized blocks. Each fold validates on its block
and trains on all earlier rows. The leading, training-only rows have a null `valid_fold`.
The job fails if a group is too small to give every fold a row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.sql import quote_identifier
from wattloom.operators.duplicates import explode_copies
from wattloom.operators.frames import summarize
from wattloom.operators.joins import lookup
from wattloom.operators.ordering import GroupOrder
from wattloom.operators.ranking import with_positions
from wattloom.sources.workspace import (
    materialize,
    no_dictionary_options,
    no_statistics_options,
)


def with_ranked_folds(df: DataFrame, order: GroupOrder, folds: int) -> DataFrame:
    """Add each row's `position` within its group and its `valid_fold`, both zero-based."""
    ranked = _require_min_group_size(with_positions(df, order), order.keys, folds)
    start_conditions = [
        f"position >= {_fold_start_sql(fold, folds)}" for fold in range(folds)
    ]
    return ranked.selectExpr("* except (group_size)", _valid_fold_sql(start_conditions))


def with_folds(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    folds: int,
    counts: DataFrame | None = None,
    by: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Add the same `valid_fold` as `with_ranked_folds`, in one scan and without a full sort.

    The result is materialized, partitioned by group. The first of `order_cols` must be a non-null
    time bucket, such as an hour. `counts` holds the number of `rows` per group and bucket, which
    identifies the boundary bucket where each block starts. Only rows in those buckets are ranked.
    Rows after the counted buckets go to the last block, and groups without counts get no fold.
    If `counts` is omitted, it is computed with a second scan of `df`.

    If SQL `aggregates` are given, the same scan also aggregates each fold, grouped on the `by`
    columns. Rows in boundary buckets are aggregated separately from the rest.
    """
    time_col, *tiebreakers = order_cols
    if counts is None:
        counts = summarize(df, [*keys, time_col], rows="count(*)")
    fold_starts = materialize(
        _block_starts(counts, keys, time_col, folds), "fold-starts"
    )
    columns = list(map(quote_identifier, df.columns))
    time_sql = quote_identifier(time_col)
    flagged = lookup(df, fold_starts, keys).selectExpr(
        *columns,
        _valid_fold_sql([f"{time_sql} > _time_{n}" for n in range(folds)]),
        " or ".join(f"{time_sql} <=> _time_{n}" for n in range(folds))
        + " as _at_start",
    )
    group_cols = [*keys, *by, "valid_fold"]
    if aggregates:
        non_boundary_df, boundary_df = _aggregate_non_boundary_rows(
            flagged, keys, group_cols, aggregates
        )
    else:
        materialized = materialize(flagged, "folds", [*keys, "_at_start"])
        non_boundary_df = materialized.filter("not _at_start")
        boundary_df = materialized.filter("_at_start")

    ranked = with_positions(
        boundary_df, GroupOrder.balanced(boundary_df, [*keys, time_col], tiebreakers)
    )
    start_conditions = [
        f"if({time_sql} = _time_{n}, position >= _rank_{n}, {time_sql} > _time_{n})"
        for n in range(folds)
    ]
    assigned = lookup(ranked, fold_starts, keys).selectExpr(
        *columns, _valid_fold_sql(start_conditions)
    )
    assigned = summarize(assigned, group_cols, **aggregates) if aggregates else assigned
    return materialize(assigned, "fold-edges").unionByName(
        non_boundary_df.select(*assigned.columns)
    )


def _aggregate_non_boundary_rows(
    flagged: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    aggregates: Mapping[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Return the aggregated non-boundary rows and the unaggregated boundary rows."""
    detail_cols = {
        f"_kept_{c}": c for c in flagged.columns if c not in (*group_cols, "_at_start")
    }
    boundary_exprs = (
        F.expr(f"if(_at_start, {quote_identifier(c)}, null) as {quote_identifier(k)}")
        for k, c in detail_cols.items()
    )
    aggregated = summarize(
        flagged,
        [*group_cols, "_at_start", *boundary_exprs],
        _copies="count(*)",
        **aggregates,
    )
    options = no_dictionary_options(aggregates) | no_statistics_options(
        aggregated.columns
    )
    materialized = materialize(aggregated, "folds", [*keys, "_at_start"], **options)
    boundary_df = (
        materialized.filter("_at_start")
        .drop(*aggregates)
        .withColumnsRenamed(detail_cols)
    )
    return materialized.filter("not _at_start"), explode_copies(
        boundary_df, spread=False
    )


def _block_starts(
    counts: DataFrame, keys: Sequence[str], time_col: str, folds: int
) -> DataFrame:
    """Return the time bucket and within-bucket rank of each block's first row, per group."""
    ranked = with_positions(counts, GroupOrder(keys, [time_col]), "rows")
    aggregates = {}
    for fold in range(folds):
        rank_sql = f"{_fold_start_sql(fold, folds)} - position"
        aggregates[f"_time_{fold}"] = (
            f"max({quote_identifier(time_col)}) filter (where {rank_sql} >= 0)"
        )
        aggregates[f"_rank_{fold}"] = f"min({rank_sql}) filter (where {rank_sql} >= 0)"
    return summarize(_require_min_group_size(ranked, keys, folds), keys, **aggregates)


def _fold_start_sql(fold: int, folds: int) -> str:
    return f"(group_size - {folds - fold} * (group_size div {folds + 1}))"


def _valid_fold_sql(start_conditions: Sequence[str]) -> str:
    blocks_reached = " + ".join(f"int({condition})" for condition in start_conditions)
    return f"nullif({blocks_reached}, 0) - 1 as valid_fold"


def _require_min_group_size(
    ranked: DataFrame, keys: Sequence[str], folds: int
) -> DataFrame:
    group_json = F.to_json(F.struct(*keys, "group_size"))
    error = F.raise_error(
        F.concat(F.lit(f"too few rows for {folds} folds: "), group_json)
    )
    return ranked.filter(F.when(F.col("group_size") > folds, True).otherwise(error))
