"""Upsert a stream of corrections into a table of current values."""

from pyspark.sql import DataFrame

from wattloom.functions.clock import to_calendar_date
from wattloom.plans.corrections import superseding_updates
from wattloom.schema import READING_COLUMNS, READING_KEY, build_schema
from wattloom.sources.stored import KeyedTable
from wattloom.streaming.feeds import StreamJob


def upsert_updates(updates: DataFrame, output: str) -> StreamJob:
    """Upsert the latest update for each reading, ignoring stale updates that arrive late."""
    schema = build_schema(*READING_COLUMNS, "update_id", "received_at")
    table = KeyedTable(
        updates.sparkSession,
        f"{output}/table",
        schema,
        READING_KEY,
        to_calendar_date("ts"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read(batch_id, table.partitions_of(batch_df))
        table.upsert(superseding_updates(batch_df, existing_df), batch_id)

    return StreamJob(updates, write_batch, table.read, output)
