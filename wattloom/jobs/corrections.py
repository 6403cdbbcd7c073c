"""Incrementally apply corrections to stored readings and features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.clock import timestamp_ntz_literal
from wattloom.jobs.features import TrainingFeatures
from wattloom.operators.bloom import split_by_bloom_filter
from wattloom.operators.joins import lookup
from wattloom.operators.ordering import repartition_by_size
from wattloom.plans.corrections import (
    RECENCY_COLUMNS,
    upsert_readings,
    superseding_updates,
)
from wattloom.plans.features import training_features
from wattloom.plans.meter_faults import max_reading_per_key
from wattloom.plans.repair import Timeline
from wattloom.schema import READING_COLUMNS, READING_KEY, build_schema
from wattloom.sources.inputs import Inputs
from wattloom.sources.stored import PrefilteredKeyedTable
from wattloom.sources.workspace import materialize

_READING_KEY_SCHEMA = build_schema(*READING_KEY)


class CurrentReadings:
    """A stored table holding the current reading for each series and timestamp.

    `status` is 'kept' until an update arrives, and then 'updated', or 'inserted' for a new key.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(*READING_COLUMNS, *RECENCY_COLUMNS).add(
            "status", "string"
        )
        self.table = PrefilteredKeyedTable(spark, path, schema, READING_KEY)

    def start_from(self, readings_df: DataFrame) -> None:
        """Overwrite the table with `readings_df`, deduplicated to the maximum reading per key."""
        # Nearly all keys are unique, so map-side aggregation would only waste memory.
        self.table.replace(
            max_reading_per_key(
                repartition_by_size(readings_df, READING_KEY, readings_df.count())
            ).selectExpr(
                "*",
                "cast(null as timestamp_ntz) as received_at",
                "cast(null as bigint) as update_id",
                "'kept' as status",
            )
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a batch of updates. Batches may overlap, be replayed or arrive out of order."""
        candidates_df, _ = split_by_bloom_filter(
            self.table.read(),
            updates_df.select(*READING_KEY).to(_READING_KEY_SCHEMA),
            READING_KEY,
        )
        changes_df = superseding_updates(updates_df, candidates_df)
        status = F.expr(
            "if(previous.status in ('kept', 'updated'), 'updated', 'inserted')"
        )
        self.table.upsert(changes_df.withColumn("status", status))


def refresh_training_features(
    inputs: Inputs, stored_features: TrainingFeatures, since: datetime | None = None
) -> None:
    """Recompute and upsert features for buildings with updates, reusing the stored size limits.

    Repairs are independent per building, so other buildings' rows are neither read nor rewritten.
    If `since` is given, only buildings with an update received at or after it are recomputed;
    their earlier updates still apply.
    """
    readings_df, weather_df, buildings_df = inputs.training
    updates_df = inputs["reading_updates"]
    recent_df = (
        updates_df.filter(F.col("received_at") >= timestamp_ntz_literal(since))
        if since
        else updates_df
    )
    affected_ids_df = materialize(
        recent_df.select("building_id").distinct(), "touched-buildings"
    )

    def filter_to_affected(df: DataFrame) -> DataFrame:
        return lookup(df, affected_ids_df, ["building_id"], "left_semi")

    corrected_df = upsert_readings(
        filter_to_affected(readings_df), filter_to_affected(updates_df)
    )
    timeline = Timeline.of(
        materialize(corrected_df, "corrected"),
        weather_df,
        filter_to_affected(buildings_df),
    )
    stored_features.table.upsert(
        training_features(timeline, stored_features.size_limits())
    )
