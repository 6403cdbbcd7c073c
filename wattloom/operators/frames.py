"""Helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import starmap

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.functions.sql import quote_identifier, string_literal


def small_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model metadata.

    Using Arrow produces a local relation of known size that needs no Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_labelled(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        frame.select(F.lit(name).alias(label_col), "*")
        for name, frame in frames.items()
    )


def summarize(
    frame: DataFrame, keys: Sequence[Column | str], **figures: Column | str
) -> DataFrame:
    """Group by `keys` and compute named aggregates, given as Columns or SQL expressions."""
    return frame.groupBy(*keys).agg(*_alias_expressions(figures))


def summarize_each(
    frame: DataFrame,
    keys: Sequence[str],
    label_col: str,
    figures: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Compute several sets of SQL aggregates with the same schema in one pass.

    Returns one row per group and set, with the set's name in `label_col`.
    """

    def build_struct_sql(name: str, aggregates: Mapping[str, str]) -> str:
        fields = {label_col: string_literal(name), **aggregates}
        return f"struct({', '.join(f'{value} as {quote_identifier(n)}' for n, value in fields.items())})"

    records_sql = f"array({', '.join(starmap(build_struct_sql, figures.items()))})"
    return summarize(frame, keys, _records=records_sql).select(
        *keys, F.inline("_records")
    )


def parallelize_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it uses at most half, before costly per-row work."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if 2 * scan.rdd.getNumPartitions() > cores else scan.repartition(cores)


@contextmanager
def cached(frame: DataFrame, on_disk: bool = False) -> Iterator[DataFrame]:
    """Persist a DataFrame, optionally on disk only, for the duration of a `with` block."""
    try:
        yield frame.persist(StorageLevel.DISK_ONLY) if on_disk else frame.persist()
    finally:
        frame.unpersist()


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ValueError above `max_rows` to protect driver memory."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def _alias_expressions(expressions: Mapping[str, Column | str]) -> list[Column]:
    return [
        (
            F.expr(f"{value} as {quote_identifier(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]
