"""Duplicate detection and deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.frames import summarize
from wattloom.operators.ordering import GroupOrder, shuffle_partition_count
from wattloom.operators.ranking import with_positions

COPIES_PER_CHUNK = 10_000


def flag_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number the rows for each key, ordered by the non-key columns, and flag duplicates.

    Adds `occurrence` (1-based), `duplicated` (true after the first occurrence), `exact_copy` (an
    earlier row is identical) and `conflicting` (true for all rows of a key whose rows differ).

    Identical rows are collapsed into counts before the shuffle and expanded afterwards, so a
    heavily duplicated row cannot overload a single task.
    """
    order = GroupOrder.balanced(
        df, keys, [name for name in df.columns if name not in keys]
    )
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    rows = explode_copies(
        with_positions(counts, order, "_copies"), spread=order.is_sliced
    )
    occurrence = F.col("position") + F.col("_copy") + 1
    return rows.select(
        *df.columns,
        occurrence.alias("occurrence"),
        (occurrence > 1).alias("duplicated"),
        (F.col("_copy") > 0).alias("exact_copy"),
        (F.col("group_size") > F.col("_copies")).alias("conflicting"),
    )


def explode_copies(counts: DataFrame, spread: bool) -> DataFrame:
    """Emit each row `_copies` times, numbered from 0 in `_copy`."""
    last_index = F.col("_copies") - 1
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_CHUNK))
    chunks = counts.withColumn("_start", F.explode(chunk_starts))
    if spread:
        chunks = chunks.repartition(
            shuffle_partition_count(counts.sparkSession), *chunks.columns
        )
    chunk_end = F.least(F.col("_start") + COPIES_PER_CHUNK - 1, last_index)
    return chunks.withColumn("_copy", F.explode(F.sequence("_start", chunk_end)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, defined as the one with the greatest `order_cols`."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)


def subtract_distinct(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing_df`, treating nulls as equal.

    Equivalent to `DataFrame.subtract`, with map-side deduplication and one shuffle instead of two.
    """
    flagged = df.withColumn("_known", F.lit(False)).unionByName(
        existing_df.withColumn("_known", F.lit(True))
    )
    deduplicated = summarize(flagged, df.columns, _known="bool_or(_known)")
    return deduplicated.filter("not _known").drop("_known")
