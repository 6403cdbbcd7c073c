"""Upserts of corrections and late-arriving readings, keeping the last update received per key."""

from pyspark.sql import DataFrame

from wattloom.operators.bloom import split_by_bloom_filter
from wattloom.operators.duplicates import latest_per_key
from wattloom.operators.joins import lookup
from wattloom.schema import READING_COLUMNS, READING_KEY, READINGS_SCHEMA, build_schema

RECENCY_COLUMNS = ("received_at", "update_id")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each reading key."""
    return latest_per_key(updates, READING_KEY, RECENCY_COLUMNS)


def upsert_readings(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update per key into `readings`, replacing all existing rows for that key.

    A Bloom filter limits the join to readings that may have an update, so the rest are never sorted.
    """
    update_keys = updates.select(*READING_KEY).to(build_schema(*READING_KEY))
    candidates_df, unmatched_df = split_by_bloom_filter(
        readings.to(READINGS_SCHEMA), update_keys, READING_KEY
    )
    false_positives_df = lookup(
        candidates_df, update_keys.distinct(), READING_KEY, "left_anti"
    )
    return unmatched_df.unionByName(false_positives_df).unionByName(
        latest_updates(updates).select(*READING_COLUMNS)
    )


def superseding_updates(updates: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the latest update per key, unless `target_df` already has the same or a newer one.

    `previous` holds the existing row that an update replaces, or null. Only newer updates are
    returned, so applying batches is idempotent and order-independent.
    """
    join_keys = list(READING_KEY)
    # The semi-join lets Spark broadcast a small batch and avoid shuffling the target table.
    matched_df = target_df.join(
        updates.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    previous_df = matched_df.selectExpr(*join_keys, "struct(*) as previous")
    return (
        latest_updates(updates)
        .join(previous_df, join_keys, "left")
        .filter(
            "previous.update_id is null"
            " or (received_at, update_id) > (previous.received_at, previous.update_id)"
        )
    )
