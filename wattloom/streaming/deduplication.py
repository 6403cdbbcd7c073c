"""Deduplicate a stream, regardless of how late the duplicates arrive.

Without a watermark, `dropDuplicates` would keep every row ever seen in the state store. Instead,
each batch is deduplicated against the matching date partitions of the output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattloom.functions.clock import to_calendar_date
from wattloom.operators.duplicates import subtract_distinct
from wattloom.operators.joins import semi_join
from wattloom.schema import READINGS_SCHEMA
from wattloom.sources.stored import AppendTable
from wattloom.streaming.feeds import StreamJob


def deduplicate_readings(readings: DataFrame, output: str) -> StreamJob:
    """Append each distinct reading to the output table exactly once."""
    table = open_daily_table(readings.sparkSession, f"{output}/table", READINGS_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(table, batch_df, batch_id)

    return StreamJob(readings, write_batch, table.read, output)


def open_daily_table(spark: SparkSession, path: str, schema: StructType) -> AppendTable:
    """Open an append-only table partitioned by the date of `ts`."""
    return AppendTable(spark, path, schema, to_calendar_date("ts"))


def append_new_rows(table: AppendTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append the batch's distinct rows that are not already in the table."""
    incoming_df = batch_df.select(*table.schema.names)
    existing_df = table.read(batch_id, table.partitions_of(incoming_df))
    table.append(
        subtract_distinct(
            incoming_df, semi_join(existing_df, incoming_df, incoming_df.columns)
        ),
        batch_id,
    )
