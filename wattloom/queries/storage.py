"""Queries for file ingestion, table import and export, and incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.concurrency import map_concurrently
from wattloom.functions.literals import aggregate_to_literal
from wattloom.jobs.corrections import CurrentReadings, refresh_training_features
from wattloom.jobs.features import build_training_features
from wattloom.jobs.ingest import IngestedTables, ingest_csv_lines
from wattloom.operators.frames import parallelize_scan, summarize, union_labelled
from wattloom.operators.profile import column_statistics
from wattloom.schema import FORECAST_INPUTS, READING_COLUMNS, READINGS_SCHEMA
from wattloom.sources import deliveries
from wattloom.sources.csv_files import read_csv, read_csv_inferred, write_csv
from wattloom.sources.inputs import Inputs
from wattloom.sources.meter_folders import MeterPartitionedTable
from wattloom.sources.workspace import scratch_path


def ingest_reading_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid lines of the meter exports into typed readings."""
    return _ingest(spark, folder, "reading_lines").rows


def rejected_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined meter export lines, each with a rejection reason for the sender."""
    return _ingest(spark, folder, "reading_lines").quarantine


def ingest_weather_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid station export lines into one weather table, matching columns by name."""
    return _ingest(spark, folder, "weather_lines").rows


def ingest_building_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid lines of the building metadata exports into typed records."""
    return _ingest(spark, folder, "building_lines").rows


def infer_file_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each source file's column types from its values."""
    inputs = Inputs(spark, folder)
    lines_df = union_labelled(
        {name: inputs[name] for name in deliveries.LAYOUTS}, "table_name"
    )
    return deliveries.infer_file_schemas(lines_df, ["table_name", "file_name"])


def csv_export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Join readings with building attributes, export them to CSV and read them back."""
    inputs = Inputs(spark, folder)
    df = parallelize_scan(inputs["readings"]).join(
        inputs["buildings"], "building_id", "left"
    )
    path = scratch_path(spark, "export")
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


def load_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the columns of the five inputs after loading them from CSV with schema inference."""
    inputs = Inputs(spark, folder)

    def profile_round_trip(name: str) -> DataFrame:
        path = scratch_path(spark, name)
        write_csv(parallelize_scan(inputs[name]), path)
        ts_columns = [column for column in inputs[name].columns if column == "ts"]
        return column_statistics(read_csv_inferred(spark, path, ts_columns))

    reports = map_concurrently(spark, profile_round_trip, FORECAST_INPUTS)
    return union_labelled(dict(zip(FORECAST_INPUTS, reports)), "table_name")


def meter_folder_store(
    spark: SparkSession, folder: str, rerun_meter: int = 3
) -> DataFrame:
    """Write readings partitioned by meter, overwrite one partition and summarize each."""
    readings_df = Inputs(spark, folder)["readings"].distinct()
    table = MeterPartitionedTable(
        spark, scratch_path(spark, "meter-folders"), READINGS_SCHEMA
    )
    table.write(readings_df)
    table.write_meter(readings_df, rerun_meter)
    return summarize(
        table.read(),
        ["meter"],
        row_count="count(*)",
        building_count="count(distinct building_id)",
        null_readings="count_if(meter_reading is null)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        reading_sum="sum(meter_reading)",
    )


def upsert_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert updates into the stored readings in two batches, split at the median arrival time."""
    inputs = Inputs(spark, folder)
    current_readings = CurrentReadings(spark, scratch_path(spark, "current-readings"))
    current_readings.start_from(inputs["readings"])
    updates_df = inputs["reading_updates"]
    is_early = F.col("received_at") <= aggregate_to_literal(
        updates_df, F.percentile_approx("received_at", 0.5)
    )
    current_readings.merge(updates_df.filter(is_early))
    current_readings.merge(updates_df.filter(~is_early))
    return current_readings.table.read().select(*READING_COLUMNS, "update_id", "status")


def incremental_feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild features for buildings with updates and return the stored training table."""
    inputs = Inputs(spark, folder)
    features = build_training_features(inputs, scratch_path(spark, "training-features"))
    refresh_training_features(inputs, features)
    return features.table.read()


def _ingest(spark: SparkSession, folder: str, table: str) -> IngestedTables:
    lines_df = Inputs(spark, folder)[table]
    return ingest_csv_lines(
        lines_df, deliveries.LAYOUTS[table], scratch_path(spark, "ingest")
    )
