"""Apply a user-defined pandas function to each group."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BooleanType, IntegralType, StructType

from wattloom.functions.sql import quote_identifier
from wattloom.operators.ordering import shuffle_partition_count

RESULT_BATCH_ROWS = 10_000

_STARTS_GROUP = "_starts_group"
_COPY = "_without_nulls_"


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[..., pd.DataFrame],
    schema: StructType | str,
    /,
    **kwargs: Any,
) -> DataFrame:
    """Apply `function(group, **kwargs)` to each group and union the results, dropping null keys.

    This is an extension point for logic that Spark cannot express; no built-in job depends on it.
    Each group must fit in memory, so choose keys that bound its size, such as a series and a date.
    For larger groups, use `apply_to_group_batches`.

    The Python round trip usually dominates the cost of a small group, so groups are batched.
    The function still receives one group at a time, with the dtypes it would have without batching.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def process_group(group: pd.DataFrame) -> pd.DataFrame:
        return function(group, **kwargs)

    # In pandas, one null upcasts an integer or boolean column for the whole batch, so send a
    # null-free copy to restore the dtype. Nested types have no such copy and use applyInPandas.
    rows = _repartition_by_group(df, keys)
    if not all(isinstance(field.dataType, AtomicType) for field in df.schema):
        return rows.groupBy(*keys).applyInPandas(process_group, schema)
    non_null_copies = {
        field.name: F.coalesce(
            quote_identifier(field.name), F.lit(0).cast(field.dataType)
        )
        for field in df.schema
        if field.name not in keys
        and isinstance(field.dataType, IntegralType | BooleanType)
    }
    copied_cols = list(non_null_copies)

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = (
            _concat_group_chunks(chunks, copied_cols)
            for chunks in _iter_group_chunks(batches)
        )
        return _batch_results(map(process_group, groups), len(schema))

    starts_group = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0))) == 1
    helper_cols = {_COPY + name: copy for name, copy in non_null_copies.items()} | {
        _STARTS_GROUP: starts_group
    }
    return rows.withColumns(helper_cols).mapInPandas(process_batches, schema)


def apply_to_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    function: Callable[..., Iterator[pd.DataFrame]],
    schema: StructType | str,
    /,
    **kwargs: Any,
) -> DataFrame:
    """Apply `function(batches, **kwargs)` to each group and union the results, dropping null keys.

    The function receives each group as an iterator of pandas DataFrames, sorted ascending by
    `order_cols` with nulls last, and may stop reading early. Spark sorts the rows, spilling to disk
    if needed, and sends `spark.sql.execution.arrow.maxRecordsPerBatch` rows at a time. Group size
    is therefore not limited by memory, although each group is still processed by a single task.
    """

    def process_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from function(batches, **kwargs)

    sorted_df = _repartition_by_group(df, keys).sortWithinPartitions(
        *keys, *map(F.asc_nulls_last, order_cols)
    )
    return sorted_df.groupBy(*keys).applyInPandas(process_group, schema)


def _iter_group_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[list[pd.DataFrame]]:
    """Yield each group as a list of chunks, one for each batch it spans."""
    chunks = []
    for batch in batches:
        starts_group = batch.pop(_STARTS_GROUP).to_numpy()
        # Copying consolidates columns of the same dtype into one array, which is faster to slice.
        rows = batch.copy()
        for start, end in pairwise(
            sorted({0, *np.flatnonzero(starts_group).tolist(), len(rows)})
        ):
            if chunks and starts_group[start]:
                yield chunks
                chunks = []
            chunks.append(rows.iloc[start:end])
    if chunks:
        yield chunks


def _concat_group_chunks(
    chunks: list[pd.DataFrame], copied_cols: Sequence[str]
) -> pd.DataFrame:
    group = (pd.concat(chunks) if len(chunks) > 1 else chunks[0]).reset_index(drop=True)
    for name in copied_cols:
        non_null_copy = group.pop(_COPY + name)
        if group[name].dtype != non_null_copy.dtype and not group[name].hasnans:
            group[name] = non_null_copy
    return group


def _batch_results(
    results: Iterator[pd.DataFrame], num_cols: int
) -> Iterator[pd.DataFrame]:
    """Concatenate consecutive results only while their columns and dtypes match, to avoid casts."""
    buffer, buffered_rows, schema = [], 0, None
    for result in results:
        if not isinstance(result, pd.DataFrame):
            raise TypeError(
                f"the function must return a pandas DataFrame, not {type(result)}"
            )
        if result.shape[1] != num_cols and result.shape != (0, 0):
            raise ValueError(
                f"the schema has {num_cols} columns, the result {list(result.columns)}"
            )
        if result.empty:
            continue
        previous_schema = schema
        schema = (result.columns.tolist(), result.dtypes.tolist())
        if buffer and (buffered_rows >= RESULT_BATCH_ROWS or schema != previous_schema):
            yield pd.concat(buffer, ignore_index=True)
            buffer, buffered_rows = [], 0
        buffer.append(result)
        buffered_rows += len(result)
    if buffer:
        yield pd.concat(buffer, ignore_index=True)


def _repartition_by_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Cost scales with group count, not bytes, so pin the partition count to prevent AQE coalescing.
    return df.dropna(subset=list(keys)).repartition(
        shuffle_partition_count(df.sparkSession), *keys
    )
