"""Helpers for running NumPy and Arrow code on DataFrame rows in size-limited chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wattloom.llm.columns import as_text, unique_column_name
from wattloom.llm.ragged import slice_by_size

TEXT_CHUNK_BYTES = 2 << 20
_ROW_BYTES = 16


def with_text_columns(
    df: DataFrame,
    texts: Sequence[Column | str],
    schema: str,
    compute: Callable[..., Sequence],
    chunk_bytes: int = TEXT_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` without a shuffle, replacing any with the same names.

    `compute` receives one Arrow string array per entry of `texts`, with nulls as empty strings, and
    returns one array or list per new column. Each call gets about `chunk_bytes`, or one larger row.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in iter_text_chunks(*columns, limit=chunk_bytes):
                results = compute(
                    *(to_string_array(column[chunk]) for column in columns)
                )
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    inputs = F.struct(
        *(as_text(text).alias(f"text_{n}") for n, text in enumerate(texts))
    )
    # explode() blocks predicate pushdown, which would evaluate the UDF a second time.
    temp_col = unique_column_name(df, "computed")
    result = df.select("*", F.explode(F.array(compute_udf(inputs))).alias(temp_col))
    return result.drop(*result_type.names).select("*", f"{temp_col}.*").drop(temp_col)


def iter_text_chunks(
    *columns: pa.Array, limit: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most `limit` bytes across the string columns, or one oversized row."""
    sizes = sum(pc.binary_length(column).to_numpy() for column in columns)
    return slice_by_size(sizes + _ROW_BYTES, limit)


def to_string_array(texts: pa.Array) -> pa.StringArray:
    """Cast to a string array with 32-bit offsets, regardless of the session's offset width."""
    return texts.cast(pa.string())


def get_string_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes, and the offsets. `texts` must have no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap a contiguous array as binary values split at `offsets`, without copying the data."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group is split, yielding (batch, group offsets).

    The caller must limit the group size. Null keys compare equal.
    """
    pending_group = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        starts = _find_group_starts(batch, keys)
        pending_group = batch[starts[-1] :]
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    is_start = np.zeros(batch.num_rows, bool)
    is_start[0] = True
    for key in keys:
        codes = batch[key].dictionary_encode("encode").indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_start)
