"""Skew handling for window operations over ordered groups.

A window sends each group to one task, which fails when one group holds a third of a table. Skewed
groups are therefore range-partitioned into slices of consecutive rows. An operator processes each
slice independently and passes state to later slices through a table with one summary row per slice.

Slice boundaries affect only load balancing, never results, so they can be computed on a raw table
and reused on any DataFrame derived from it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wattloom.functions.sql import quote_identifier
from wattloom.sources.workspace import materialize

SLICE = "_slice"

# Groups of up to this many rows are never split: a task sorts them in a fraction of a second.
MIN_SLICE_ROWS_SETTING = "spark.wattloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# Spark sizes partitions by compressed bytes. Readings compress well but need many times as much
# memory when sorted, joined and grouped, so these partitions are sized by row count instead.
TASK_ROWS_SETTING = "spark.wattloom.taskRows"
DEFAULT_TASK_ROWS = 500_000

SLICES_PER_TASK = 4
MAX_SLICES = 8192
BUCKETS_PER_SLICE = 8
SAMPLES_PER_CUT = 8


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count that is always considered safe for a single task."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed to process `row_count` rows in memory."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `row_count`."""
    num_partitions = partition_count_for_rows(df.sparkSession, row_count)
    if num_partitions <= 1:
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(num_partitions / cores), *keys)


@dataclass(frozen=True, eq=False)
class GroupOrder:
    """Specification for grouping by non-null `keys` and sorting by `order` ascending, nulls last."""

    keys: Sequence[str]
    order: Sequence[str]
    crowded: Column | None = None
    search_steps: Sequence[Column] = ()
    descending: bool = False
    row_count: int = 0

    @classmethod
    def balanced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "GroupOrder":
        """Detect skewed groups in `df` and compute slice boundaries for them.

        Rows are counted per key hash bucket, so the collected counts stay small regardless of key
        cardinality. A small group that shares a bucket with a skewed one is also sliced.
        """
        spark = df.sparkSession
        bucket = F.pmod(
            F.xxhash64(F.lit(0), *keys), F.lit(BUCKETS_PER_SLICE * MAX_SLICES)
        )
        bucket_sizes = dict(df.groupBy(bucket.alias("bucket")).count().collect())
        total_rows = sum(bucket_sizes.values())
        num_slices = min(
            SLICES_PER_TASK
            * max(
                shuffle_partition_count(spark),
                partition_count_for_rows(spark, total_rows),
            ),
            MAX_SLICES,
        )
        rows_per_slice = max(min_slice_rows(spark), total_rows // num_slices)
        skewed_buckets = {
            bucket_id: size
            for bucket_id, size in bucket_sizes.items()
            if size > rows_per_slice
        }
        if not skewed_buckets:
            return cls(keys, order, row_count=total_rows)
        is_skewed = bucket.isin(*skewed_buckets)
        # Sampled boundaries give uneven slices; use twice as many to limit the largest ones.
        boundary_count = 2 * sum(skewed_buckets.values()) // rows_per_slice
        samples_per_boundary = max(1, min(SAMPLES_PER_CUT, rows_per_slice // 2))
        sample_df = df.filter(is_skewed).sample(
            min(1.0, 2 * samples_per_boundary / rows_per_slice), seed=0
        )
        steps = _binary_search_steps(
            sample_df, order, boundary_count, samples_per_boundary
        )
        return cls(keys, order, is_skewed, steps, row_count=total_rows)

    def reversed(self) -> "GroupOrder":
        """Return a copy with the same groups and slices and the opposite sort direction."""
        return replace(self, descending=not self.descending)

    @property
    def is_sliced(self) -> bool:
        """Whether any group is split into slices."""
        return self.crowded is not None

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice in a DataFrame returned by `tag`."""
        return [*self.keys, SLICE] if self.is_sliced else list(self.keys)

    @property
    def within_slice(self) -> WindowSpec:
        """The ordered window over the rows of each slice."""
        return Window.partitionBy(*self.slice_keys).orderBy(
            *map(self._sorted, self.order)
        )

    @property
    def across_slices(self) -> WindowSpec:
        """The window over each group's slice summary rows, ordered by slice ID."""
        return Window.partitionBy(*self.keys).orderBy(self._sorted(SLICE))

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column if any group is sliced and the column is missing."""
        if not self.is_sliced or SLICE in df.columns:
            return df
        sort_key = F.when(self.crowded, _position(self.order))
        tagged_df = df.withColumns({"_position": sort_key, "_cuts_passed": F.lit(0)})
        for step in self.search_steps:
            tagged_df = tagged_df.withColumn("_cuts_passed", step)
        # The generator blocks pushdown of predicates on the slice ID, which a join may infer.
        # If pushed further, the predicate would double in size at every binary search step.
        tagged_df = tagged_df.withColumn(SLICE, F.expr("explode(array(_cuts_passed))"))
        return tagged_df.drop("_position", "_cuts_passed")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add slice IDs, then repartition and sort for a window before joins widen the rows."""
        partitioned_df = repartition_by_size(
            self.tag(df), self.slice_keys, self.row_count
        )
        return partitioned_df.sortWithinPartitions(
            *self.slice_keys, *map(self._sorted, self.order)
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate and add slice IDs so that a later window needs no extra shuffle or sort.

        Duplicates are adjacent after sorting, so no hash table of seen rows is needed. Identical
        rows always land in the same slice, so skewed groups are deduplicated before slicing.
        """
        if self.is_sliced:
            df = df.filter(~self.crowded).union(df.filter(self.crowded).distinct())
        # Adding 0 normalizes -0.0, so the result does not depend on which duplicate is kept.
        float_columns = [
            (name, dtype) for name, dtype in df.dtypes if dtype in ("float", "double")
        ]
        df = df.withColumns(
            {
                c: F.expr(f"{quote_identifier(c)} + {dtype}(0)")
                for c, dtype in float_columns
            }
        )
        partitioned_df = repartition_by_size(
            self.tag(df), self.slice_keys, self.row_count
        )
        other_columns = (
            name
            for name in partitioned_df.columns
            if name not in (*self.slice_keys, *self.order)
        )
        sort_columns = [*self.order, *other_columns]
        window = Window.partitionBy(*self.slice_keys).orderBy(
            *map(self._sorted, sort_columns)
        )
        is_duplicate = F.lag(F.lit(True), 1, False).over(window)
        for name in map(quote_identifier, sort_columns):
            is_duplicate &= F.lag(name).over(window).eqNullSafe(F.col(name))
        return (
            partitioned_df.withColumn("_is_copy", is_duplicate)
            .filter("not _is_copy")
            .drop("_is_copy")
        )

    def attach(self, sorted_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join a lookup table with one row per group to the output of `arrange` or `distinct`.

        The lookup table is replicated per slice and co-partitioned with `sorted_df`, which keeps
        its partitioning and sort order even if the lookup table is too large to broadcast.
        """
        if self.is_sliced:
            max_slice_id = F.when(
                self.crowded, 2 ** len(self.search_steps) - 1
            ).otherwise(0)
            lookup_df = lookup_df.withColumn(
                SLICE, F.explode(F.sequence(F.lit(0), max_slice_id))
            )
        copartitioned_df = repartition_by_size(
            lookup_df, self.slice_keys, self.row_count
        ).hint("shuffle_hash")
        return sorted_df.join(copartitioned_df, self.slice_keys, "left")

    def _sorted(self, column: str) -> Column:
        return (
            F.desc_nulls_first(column) if self.descending else F.asc_nulls_last(column)
        )


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_window(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return a whole-partition frame, keeping the ordering to share a sort with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _position(order: Sequence[str]) -> Column:
    """Build a struct sort key from the `order` columns, ascending with nulls last."""
    parts = [
        part
        for name in map(quote_identifier, order)
        for part in (f"{name} is null", name)
    ]
    return F.expr(
        f"struct({', '.join(f'{part} as part_{i}' for i, part in enumerate(parts))})"
    )


def _binary_search_steps(
    sample_df: DataFrame,
    order: Sequence[str],
    boundary_count: int,
    samples_per_boundary: int,
) -> list[Column]:
    """Build binary search steps that count the slice boundaries at or before a row's sort key.

    Boundaries are evenly spaced in a sorted sample, so they adapt to bursts in the data. They are
    materialized so that every plan branch and task retry assigns the same slices. Inlining them as
    a literal would print thousands of values in every plan description.
    """
    sort_keys = F.sort_array(F.collect_list(_position(order)))
    boundaries_expr = F.array_distinct(
        F.filter(sort_keys, lambda _, i: (i + 1) % samples_per_boundary == 0)
    )
    boundaries = materialize(
        sample_df.agg(boundaries_expr.alias("cuts")), "cuts"
    ).scalar()

    def build_step(stride: int) -> Column:
        boundary_reached = F.get(
            boundaries, F.expr(f"_cuts_passed + {stride - 1}")
        ) <= F.expr("_position")
        return F.expr("_cuts_passed") + F.when(boundary_reached, stride).otherwise(0)

    # Allow for the sample being slightly larger than expected.
    num_steps = (boundary_count + 2 * math.isqrt(boundary_count)).bit_length()
    return [build_step(2**power) for power in reversed(range(num_steps))]
