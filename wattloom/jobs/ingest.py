"""Ingest raw CSV files into typed and quarantine tables, and build the training table from them."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattloom.concurrency import map_concurrently, run_concurrently
from wattloom.jobs.features import TrainingFeatures, build_training_features
from wattloom.operators.fills import unambiguous_values
from wattloom.operators.frames import union_all
from wattloom.sources.csv_files import CsvFormat, read_csv
from wattloom.sources.deliveries import (
    BUILDING_LAYOUT,
    READING_LAYOUT,
    WEATHER_LAYOUT,
    FileLayout,
    get_valid_rows,
    validate_lines,
    read_lines,
    build_rejection_report,
)
from wattloom.sources.inputs import Inputs
from wattloom.sources.workspace import materialize, write_table


class IngestedTables(NamedTuple):
    """The two output tables of an ingestion run. Every non-header line is in exactly one."""

    rows: DataFrame
    quarantine: DataFrame


def ingest_csv_lines(
    lines: DataFrame, layout: FileLayout, output_dir: str
) -> IngestedTables:
    """Parse the lines once, then overwrite OUTPUT_DIR/rows and OUTPUT_DIR/quarantine."""
    validated_df = materialize(validate_lines(lines, layout), "judged-lines")
    tables = run_concurrently(
        lines.sparkSession,
        lambda: write_table(get_valid_rows(validated_df), f"{output_dir}/rows"),
        lambda: write_table(
            build_rejection_report(validated_df), f"{output_dir}/quarantine"
        ),
    )
    return IngestedTables(*tables)


def load_csv_sources(
    spark: SparkSession,
    sources: Mapping[str, CsvFormat],
    schema: StructType,
    output_dir: str,
    keep_text: Sequence[str] = (),
) -> DataFrame:
    """Load CSV sources, given as a mapping of path to format, into one typed table.

    No rows are quarantined: a timestamp that is malformed or does not exist fails the job.
    Duplicates are kept. Each column in `keep_text` is also stored as raw text in NAME_text.
    """

    def read_source(path: str) -> DataFrame:
        return read_csv(
            spark, path, schema, declared=sources[path], keep_text=keep_text
        )

    return write_table(
        union_all(map_concurrently(spark, read_source, sources)), output_dir
    )


def build_features_from_csv(
    spark: SparkSession,
    readings: str,
    weather: str,
    buildings: str,
    output_dir: str,
    time_formats: Mapping[str, str] | None = None,
) -> TrainingFeatures:
    """Build the training table in OUTPUT_DIR/training_features from three raw CSV directories.

    OUTPUT_DIR/readings, OUTPUT_DIR/weather and OUTPUT_DIR/buildings each get a typed `rows` table
    and a `quarantine` table. Weather and buildings are also deduplicated to one row per key in
    `reconciled`: a column keeps its value only if all non-null values for the key match, and is
    otherwise listed in `conflicts`.
    `time_formats` sets the timestamp format for 'readings' or 'weather'.
    """

    def load(
        name: str, path: str, layout: FileLayout, keys: Sequence[str] = ()
    ) -> tuple[str, str]:
        dataset_dir = f"{output_dir}/{name}"
        layout = replace(layout, time_format=(time_formats or {}).get(name))
        df = ingest_csv_lines(read_lines(spark, path), layout, dataset_dir).rows
        if not keys:
            return name, f"{dataset_dir}/rows"
        deduped_df = unambiguous_values(
            df, keys, [c for c in layout.schema.names if c not in keys]
        )
        deduped_df = write_table(deduped_df, f"{dataset_dir}/reconciled")
        conflicts_df = deduped_df.selectExpr(*keys, "explode(conflicts) as column_name")
        write_table(conflicts_df, f"{dataset_dir}/conflicts")
        return name, f"{dataset_dir}/reconciled"

    paths = run_concurrently(
        spark,
        lambda: load("readings", readings, READING_LAYOUT),
        lambda: load("weather", weather, WEATHER_LAYOUT, ["site_id", "ts"]),
        lambda: load("buildings", buildings, BUILDING_LAYOUT, ["building_id"]),
    )
    inputs = Inputs(spark, output_dir, paths=dict(paths))
    return build_training_features(inputs, f"{output_dir}/training_features")
