"""Training and scoring feature jobs, and the output folders that the model jobs read from."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from wattloom.concurrency import run_concurrently
from wattloom.operators.frames import cached
from wattloom.operators.profile import null_counts, observe_null_counts
from wattloom.plans import features, repair_audits
from wattloom.plans.model_inputs import hourly_counts
from wattloom.plans.repair import Timeline, repair_requests
from wattloom.plans.repair_audits import SCORING_COLUMNS, TRAINING_COLUMNS
from wattloom.plans.sizes import SizeLimits
from wattloom.schema import (
    SCORING_FEATURES_SCHEMA,
    TRAINING_FEATURES_SCHEMA,
    UNORDERED_FEATURES,
)
from wattloom.sources import filesystem
from wattloom.sources.inputs import Inputs
from wattloom.sources.meter_folders import MeterPartitionedTable
from wattloom.sources.stored import SubpartitionedKeyedTable
from wattloom.sources.workspace import materialize, write_table

# Observing nulls on write costs one check per meter per row. Above this, a second scan is cheaper.
MAX_OBSERVED_METERS = 16


@dataclass(frozen=True)
class _FeatureFolder:
    spark: SparkSession
    path: str

    def size_limits(self) -> SizeLimits:
        """Load the thresholds used to assign the stored rows to size classes."""
        return SizeLimits(
            **filesystem.read_json(self.spark, f"{self.path}/size_limits.json")
        )

    def null_report(self) -> DataFrame:
        """Load the null counts per column for each stage of the job that built the table."""
        return self.spark.read.parquet(f"{self.path}/null_report")

    def save_description(self, limits: SizeLimits, null_report_df: DataFrame) -> None:
        """Overwrite the size limits and the null report."""
        filesystem.write_json(
            self.spark, f"{self.path}/size_limits.json", asdict(limits)
        )
        write_table(null_report_df, f"{self.path}/null_report")


class TrainingFeatures(_FeatureFolder):
    """Output folder for the training feature table and its metadata."""

    @property
    def table(self) -> SubpartitionedKeyedTable:
        """The feature table, keyed by building for upserts and partitioned by meter."""
        return SubpartitionedKeyedTable(
            self.spark,
            f"{self.path}/table",
            TRAINING_FEATURES_SCHEMA,
            ["building_id"],
            split_by="meter",
            unordered=UNORDERED_FEATURES,
        )

    def hourly_counts(self) -> DataFrame:
        """Return stored counts of usable rows per meter and hour, used to find fold boundaries."""
        return self.table.summary("hourly_counts", hourly_counts)


class ScoringFeatures(_FeatureFolder):
    """Output folder for the scoring feature table and its metadata."""

    @property
    def table(self) -> MeterPartitionedTable:
        """The feature table, partitioned by meter."""
        return MeterPartitionedTable(
            self.spark,
            f"{self.path}/table",
            SCORING_FEATURES_SCHEMA,
            UNORDERED_FEATURES,
        )


def build_training_features(inputs: Inputs, output: str) -> TrainingFeatures:
    """Build and write the gap-filled training table from readings, weather and building metadata.

    The narrow readings table is shuffled once. Caching preserves that partitioning for gap
    filling, whereas a written copy would lose it; lost partitions are recomputed. Nulls are counted
    during the write, and only timestamps and labels are read back, for the hourly counts.
    """
    stored_features = TrainingFeatures(inputs.spark, output)
    timeline = Timeline.of(*inputs.training)
    with cached(timeline.rows):
        null_patterns_df, repaired_df = run_concurrently(
            inputs.spark,
            lambda: repair_audits.count_null_patterns(timeline),
            timeline.repaired,
        )
        limits = SizeLimits.fit(null_patterns_df.filter("meter is not null"), "rows")
        features_df = features.with_derived_features(repaired_df, limits)
        null_counts_df = observe_null_counts(
            stored_features.table.replace, features_df, TRAINING_COLUMNS
        )
    run_concurrently(
        inputs.spark,
        stored_features.hourly_counts,
        lambda: stored_features.save_description(
            limits, repair_audits.training_null_report(null_patterns_df, null_counts_df)
        ),
    )
    return stored_features


def build_scoring_features(
    inputs: Inputs, output: str, limits: SizeLimits | None = None
) -> ScoringFeatures:
    """Build and write meter-partitioned features from requests, weather and building metadata.

    Pass the training table's `limits` to keep each building in the size class it was trained in.
    If omitted, the limits are computed from the requests.
    """
    stored_features = ScoringFeatures(inputs.spark, output)
    tables = inputs.scoring
    effective_limits, repaired_df, pre_fill_counts_df = run_concurrently(
        inputs.spark,
        lambda: limits or features.scoring_size_limits(*tables),
        lambda: repair_requests(*tables),
        lambda: materialize(
            repair_audits.count_scoring_nulls_before_fill(*tables), "null-counts"
        ),
    )
    features_df = features.with_derived_features(repaired_df, effective_limits)
    meters_df = pre_fill_counts_df.filter("column_name = 'meter'")
    meters = [row.meter for row in meters_df.take(MAX_OBSERVED_METERS + 1)]
    if 0 < len(meters) <= MAX_OBSERVED_METERS:
        null_counts_df = observe_null_counts(
            stored_features.table.write, features_df, SCORING_COLUMNS, "meter", meters
        )
    else:
        stored_features.table.write(features_df)
        null_counts_df = null_counts(
            stored_features.table.read(), SCORING_COLUMNS, ["meter"]
        )
    stored_features.save_description(
        effective_limits,
        repair_audits.scoring_null_report(pre_fill_counts_df, null_counts_df),
    )
    return stored_features
