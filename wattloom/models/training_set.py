"""Usable feature rows, aggregated into weighted training examples and split into time blocks."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.concurrency import run_concurrently
from wattloom.functions.categories import MISSING_LEVEL
from wattloom.functions.clock import timestamp_ntz_literal
from wattloom.functions.errors import constant_prediction_mse
from wattloom.models.inputs import MISSING_INPUT, InputSpec
from wattloom.operators.frames import collect_bounded, summarize
from wattloom.operators.joins import lookup
from wattloom.operators.ordering import repartition_by_size
from wattloom.plans.encoding import CATEGORY_COLUMNS, Encoding, level_counts
from wattloom.plans.model_inputs import (
    DEFAULT_CUTOFF,
    NUMERIC_INPUTS,
    TIME_ORDER,
    counts_to_cutoff,
    hourly_counts,
    train_rows,
    filter_usable,
    with_time_folds,
)
from wattloom.plans.sizes import SizeLimits
from wattloom.schema import CYCLICAL_FEATURES
from wattloom.sources.workspace import (
    materialize,
    no_dictionary_options,
    no_statistics_options,
)

# Each meter type runs its own Spark jobs. Higher cardinality suggests the column holds IDs.
MAX_METER_TYPES = 1000

EXAMPLES_PER_PARTITION = 100_000


_INPUTS = (*NUMERIC_INPUTS, *CATEGORY_COLUMNS)
_SITE_HOUR = ("site_id", *CYCLICAL_FEATURES)
_EXAMPLE_AGGREGATES = {
    "weight": "count(*)",
    "total": "sum(meter_reading)",
    "total_log": "sum(nvl(meter_reading * ln(meter_reading), 0))",
    "label": "avg(log1p(meter_reading))",
    "variance": "var_pop(log1p(meter_reading))",
    "first_ts": "min(ts)",
    "last_ts": "max(ts)",
    "checksum": "sum(shiftright(xxhash64(building_id, ts, meter_reading), 28))",
}

MEAN_LABEL = "sum(weight * label) / sum(weight)"
LABEL_VARIANCE = f"greatest(sum(weight * (variance + label * label)) / sum(weight) - pow({MEAN_LABEL}, 2), 0)"
# xxhash64 skips nulls, so replace them with the same sentinel values the models use.
_HASHED_INPUTS = ", ".join(
    [f"nvl({name}, {MISSING_INPUT}D)" for name in NUMERIC_INPUTS]
    + [f"nvl(string({name}), '{MISSING_LEVEL}')" for name in CATEGORY_COLUMNS]
)
_BLOCK_AGGREGATES = {
    "rows": "sum(weight)",
    "examples": "count(*)",
    "first_ts": "min(first_ts)",
    "last_ts": "max(last_ts)",
    "mean": MEAN_LABEL,
    "spread": f"sqrt({LABEL_VARIANCE})",
    "unexplained": "sum(weight * variance) / sum(weight)",
    "digest": f"bit_xor(xxhash64({_HASHED_INPUTS}, weight, checksum))",
}


class BlockStats(NamedTuple):
    """Counts, time range and ln(1 + reading) statistics for one block of one meter.

    `unexplained` is the variance among rows with identical inputs. `digest` changes with any input
    or label, but is independent of row order and partitioning.
    """

    meter: int
    number: int
    rows: int
    examples: int
    first_ts: datetime
    last_ts: datetime
    mean: float
    spread: float
    unexplained: float
    digest: int


@dataclass(frozen=True)
class TrainingSet:
    """Weighted training examples for all meters.

    Rows with identical inputs, such as a high-frequency meter's readings within one hour or similar
    buildings at one site, are aggregated into one example. For readings y, `weight` is the row
    count, `total` is the sum of y, `total_log` is the sum of y ln y, and `label` and `variance` are
    the mean and variance of ln(1 + y). These yield the same losses as the individual rows.

    `block` 0 is the earliest time range. Fold i trains on blocks 0 to i and validates on block
    i + 1, and the last block is the holdout after the cutoff.
    """

    examples: DataFrame
    specs: Mapping[int, InputSpec]
    blocks: Sequence[BlockStats]
    folds: int

    @classmethod
    def of(
        cls,
        features: DataFrame,
        limits: SizeLimits,
        cutoff: datetime = DEFAULT_CUTOFF,
        folds: int = 0,
        counts: DataFrame | None = None,
    ) -> "TrainingSet":
        """Build a training set from a materialized feature table.

        Without folds, all rows up to the cutoff are in block 0 and the table is scanned once. Folds
        require a second, column-pruned scan, unless the table's `hourly_counts` are passed as
        `counts` and the cutoff falls on the hour.
        """
        examples = _aggregate_examples(features, cutoff, folds, counts)
        encoding, blocks = run_concurrently(
            features.sparkSession,
            lambda: Encoding.from_counts(level_counts(examples, "weight")),
            lambda: _collect_block_stats(examples, folds),
        )
        specs = {
            meter: InputSpec(levels, limits)
            for meter, levels in encoding.levels.items()
        }
        return cls(examples, specs, blocks, folds)

    def with_cutoff(self, features: DataFrame, cutoff: datetime) -> "TrainingSet":
        """Return this training set split at a new cutoff. `features` must be its source table.

        Only examples that span the new cutoff are re-aggregated. Examples split by the current
        cutoff are not merged back together.
        """
        if self.folds:
            raise ValueError(
                "folds depend on the cutoff, so it can be moved only without them"
            )
        starts_after, ends_after = (
            F.col(ts_col) > timestamp_ntz_literal(cutoff)
            for ts_col in ("first_ts", "last_ts")
        )
        is_holdout = starts_after.eqNullSafe(True)
        spans_cutoff = ~starts_after.eqNullSafe(ends_after)
        keys = ["meter", *_INPUTS]
        spans = self.examples.filter(spans_cutoff).select(*keys, "first_ts", "last_ts")
        spans = materialize(spans, "divided-examples")
        ts_bounds = (
            spans.selectExpr(bound).scalar()
            for bound in ("min(first_ts)", "max(last_ts)")
        )
        candidates = features.filter(F.col("ts").between(*ts_bounds)).select(
            *keys, *TIME_ORDER
        )
        rows = lookup(candidates, spans, keys, "inner").filter(
            "ts between first_ts and last_ts"
        )
        split_examples = _aggregate_examples(
            materialize(rows, "divided-rows"), cutoff, 0, None
        )
        unsplit_examples = self.examples.filter(~spans_cutoff).withColumn(
            "block", is_holdout.cast("int")
        )
        examples = unsplit_examples.unionByName(split_examples)
        return TrainingSet(examples, self.specs, _collect_block_stats(examples, 0), 0)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the examples DataFrame."""
        return self.examples.sparkSession

    @property
    def holdout_block(self) -> int:
        """The block number for rows after the cutoff."""
        return self.folds + 1

    def rows_through(self, meter: int, last_block: int) -> int:
        """Return a meter's row count in blocks 0 to `last_block`."""
        return sum(block.rows for block in self.blocks_through(meter, last_block))

    def partition_count(self, meter: int, last_block: int) -> int:
        """Return the number of partitions that `dealt` produces."""
        num_examples = sum(
            block.examples for block in self.blocks_through(meter, last_block)
        )
        return math.ceil(num_examples / EXAMPLES_PER_PARTITION)

    def examples_through(self, meter: int, last_block: int) -> DataFrame:
        """Return a meter's examples in blocks 0 to `last_block`."""
        return self.examples.filter(f"meter = {meter} and block <= {last_block}")

    def dealt(self, meter: int, last_block: int) -> DataFrame:
        """Return a meter's examples, evenly partitioned and sorted by content hash.

        The deterministic layout makes training reproducible. It also ensures that a partition
        recomputed after executor loss has the same row order, which boosting relies on.
        """
        key_sql = ", ".join(["block", *_INPUTS, "first_ts"])
        return (
            self.examples_through(meter, last_block)
            .withColumn("digest", F.expr(f"xxhash64({key_sql})"))
            .repartition(self.partition_count(meter, last_block), "digest")
            .sortWithinPartitions("digest", F.expr(f"struct({key_sql})"))
        )

    def judged_blocks(self, meter: int, last_block: int) -> range:
        """Return a meter's evaluation blocks: the next one, or its training blocks if that is empty."""
        next_block = last_block + 1
        has_next_block = self.blocks_through(meter, next_block)[-1].number == next_block
        return (
            range(next_block, next_block + 1) if has_next_block else range(next_block)
        )

    def constant_rmsle(self, meter: int, last_block: int, eval_blocks: range) -> float:
        """Return the baseline RMSLE on `eval_blocks` of predicting the mean up to `last_block`."""

        def weighted_mean(
            blocks: list[BlockStats], value_fn: Callable[[BlockStats], float]
        ) -> float:
            return fmean(map(value_fn, blocks), [block.rows for block in blocks])

        train_mean = weighted_mean(
            self.blocks_through(meter, last_block), lambda block: block.mean
        )
        blocks = [
            b
            for b in self.blocks_through(meter, eval_blocks[-1])
            if b.number in eval_blocks
        ]
        return math.sqrt(
            weighted_mean(blocks, lambda b: b.spread**2 + (b.mean - train_mean) ** 2)
        )

    def blocks_through(self, meter: int, last_block: int) -> list[BlockStats]:
        """Return statistics for a meter's non-empty blocks from 0 to `last_block`."""
        return [b for b in self.blocks if b.meter == meter and b.number <= last_block]


def example_rmsle(log_prediction: Column) -> Column:
    """Aggregate weighted examples into the RMSLE of their source rows, given ln(1 + prediction)."""
    mse = constant_prediction_mse(log_prediction, F.col("label"), F.col("variance"))
    return F.sqrt(F.sum(F.col("weight") * mse) / F.sum("weight"))


def _collect_block_stats(examples: DataFrame, folds: int) -> list[BlockStats]:
    stats_df = summarize(examples, ["meter", "block"], **_BLOCK_AGGREGATES)
    rows = collect_bounded(
        stats_df, MAX_METER_TYPES * (folds + 2), "blocks of meter types"
    )
    return sorted(BlockStats(*row) for row in rows)


def _aggregate_examples(
    features: DataFrame, cutoff: datetime, folds: int, counts: DataFrame | None
) -> DataFrame:
    is_holdout = (F.col("ts") > timestamp_ntz_literal(cutoff)).alias("is_holdout")
    rows = filter_usable(features).select("meter", *TIME_ORDER, *_INPUTS, is_holdout)
    # Repartition first: a scan task sees few rows with identical inputs, so map-side aggregation
    # would only waste memory. Rows for a site and hour share weather values, which compress well.
    row_count = (
        features.count()
        if counts is None
        else counts.agg(F.sum("rows")).first()[0] or 0
    )
    rows = repartition_by_size(
        rows.withColumn("site_hour", F.hash(*_SITE_HOUR)), ["site_hour"], row_count
    )
    group_cols = ["site_hour", "is_holdout", *_INPUTS]
    if not folds:
        examples = summarize(
            rows, ["meter", *group_cols], valid_fold="int(null)", **_EXAMPLE_AGGREGATES
        )
        options = no_dictionary_options(_EXAMPLE_AGGREGATES) | no_statistics_options(
            examples.columns
        )
        examples = materialize(examples, "examples", partition_by=["meter"], **options)
    else:
        if counts is None:
            counts = hourly_counts(train_rows(features, cutoff))
        counts = counts_to_cutoff(counts, features, cutoff)
        examples = with_time_folds(
            rows, folds, counts, group_cols, **_EXAMPLE_AGGREGATES
        )
    block_sql = f"if(is_holdout, {folds + 1}, nvl(valid_fold + 1, 0)) as block"
    return examples.selectExpr(
        "* except (site_hour, is_holdout, valid_fold)", block_sql
    )
