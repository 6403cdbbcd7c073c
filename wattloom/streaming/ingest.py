"""Streaming ingestion of raw lines from meter export files."""

from pyspark.sql import DataFrame

from wattloom.concurrency import map_concurrently
from wattloom.operators.frames import cached, summarize, union_all
from wattloom.sources.deliveries import (
    READING_LAYOUT,
    get_rejected_lines,
    get_valid_rows,
    validate_lines,
)
from wattloom.sources.stored import AppendTable
from wattloom.streaming.feeds import StreamJob


def ingest_reading_lines(lines: DataFrame, output: str) -> StreamJob:
    """Append valid rows to OUTPUT/rows and rejected lines to OUTPUT/quarantine.

    The job's result is per-file ingestion metrics. A file's lines may span any number of batches.
    """
    spark = lines.sparkSession
    # Keep header lines in the stream so that header-only files also appear in the metrics.
    validated_df = union_all(
        [validate_lines(lines, READING_LAYOUT), lines.filter("line_no <= 1")]
    )
    tables = {
        name: AppendTable(spark, f"{output}/{name}", output_df.schema)
        for name, output_df in _split_outputs(validated_df).items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            output_dfs = _split_outputs(batch_df)
            map_concurrently(
                spark,
                lambda name: tables[name].append(output_dfs[name], batch_id),
                output_dfs,
            )

    def read_file_metrics() -> DataFrame:
        return summarize(
            tables["tallies"].read(),
            ["file_name"],
            good_lines="sum(good_lines)",
            bad_lines="sum(bad_lines)",
            null_readings="sum(null_readings)",
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
        )

    return StreamJob(validated_df, write_batch, read_file_metrics, output)


def _split_outputs(validated_df: DataFrame) -> dict[str, DataFrame]:
    is_valid = "line_no > 1 and reason is null"
    return {
        "rows": get_valid_rows(validated_df.filter("line_no > 1")),
        "quarantine": get_rejected_lines(validated_df),
        "tallies": summarize(
            validated_df,
            ["file_name"],
            good_lines=f"count_if({is_valid})",
            bad_lines="count(reason)",
            null_readings=f"count_if({is_valid} and meter_reading is null)",
            first_ts=f"min(ts) filter (where {is_valid})",
            last_ts=f"max(ts) filter (where {is_valid})",
        ),
    }
