"""Line-level validation of raw CSV files, so that an invalid line does not fail the whole file.

The input is a table of `file_name`, `line_no` and `line`, with the header in line 1. Lines are
parsed without regrouping by file, so a large file is processed with the table's full parallelism.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.functions.csv_text import (
    is_missing,
    infer_narrowest_type,
    parse_field,
    split_fields,
)
from wattloom.functions.sql import string_literal
from wattloom.operators.frames import summarize
from wattloom.operators.joins import lookup
from wattloom.operators.ordering import preceding_window
from wattloom.schema import (
    BUILDINGS_SCHEMA,
    FILE_HEADER_NAMES,
    READINGS_SCHEMA,
    WEATHER_SCHEMA,
)
from wattloom.sources.workspace import materialize

LINE_KEY = ("file_name", "line_no")


@dataclass(frozen=True)
class FileLayout:
    """The expected schema and format of a CSV file.

    `headings` sets a fixed field order. If omitted, each file's own header is used: unknown
    columns are ignored, and absent columns are treated as missing values. `time_format` overrides
    the default timestamp format.
    """

    schema: StructType
    required: tuple[str, ...]
    headings: tuple[str, ...] | None = None
    time_format: str | None = None


READING_LAYOUT = FileLayout(
    READINGS_SCHEMA,
    required=("building_id", "meter", "ts"),
    headings=("building_id", "meter", "timestamp", "meter_reading"),
)
WEATHER_LAYOUT = FileLayout(WEATHER_SCHEMA, required=("site_id", "ts"))
BUILDING_LAYOUT = FileLayout(
    BUILDINGS_SCHEMA,
    required=("building_id",),
    headings=(
        "site_id",
        "building_id",
        "primary_use",
        "square_feet",
        "year_built",
        "floor_count",
    ),
)
LAYOUTS = {
    "reading_lines": READING_LAYOUT,
    "weather_lines": WEATHER_LAYOUT,
    "building_lines": BUILDING_LAYOUT,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under `path` as numbered lines. Large files are read in splits.

    `file_name` is the full path, to distinguish files with the same name in different directories.
    Line numbers come from row IDs, which are consecutive within a split, plus each split's offset.
    The IDs are materialized before computing the offsets, so a task retry cannot change them.
    """
    split_keys = ["file_name", "split_start"]
    lines_df = (
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .selectExpr(
            "_metadata.file_path as file_name",
            "_metadata.file_block_start as split_start",
            "monotonically_increasing_id() as id",
            "value as line",
        )
    )
    lines_df = materialize(lines_df, "text-lines")
    preceding_splits = preceding_window(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_stats_df = summarize(
        lines_df, split_keys, first_id="min(id)", lines="count(*)"
    )
    offsets_df = split_stats_df.withColumn(
        "lines_before", F.sum("lines").over(preceding_splits)
    )
    return lookup(lines_df, offsets_df, split_keys).selectExpr(
        "file_name", "nvl(lines_before, 0) + id - first_id + 1 as line_no", "line"
    )


def validate_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse each line after the header into typed values, adding a rejection `reason` if invalid.

    The reason is 'empty', 'header', 'malformed', or the header name of the first invalid field.
    """
    records_df = _with_headers(lines_df, layout).withColumn(
        "fields", split_fields("line")
    )
    raw_columns = {
        f"text_{name}": _get_field(header_name)
        for name, header_name in _get_header_names(layout).items()
    }
    typed_columns = {
        field.name: parse_field(
            f"text_{field.name}", field.dataType, False, layout.time_format
        )
        for field in layout.schema
    }
    parsed_df = records_df.withColumns(raw_columns).withColumns(typed_columns)
    return parsed_df.select(
        *LINE_KEY,
        "line",
        _build_rejection_reason(layout).alias("reason"),
        *layout.schema.names,
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed values of the valid lines, with their file name and line number."""
    return validated_df.filter("reason is null").drop("line", "reason")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their rejection reason."""
    return validated_df.filter("reason is not null").select(*LINE_KEY, "line", "reason")


def build_rejection_report(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines, each with its file's rejection rate."""
    rejection_rates_df = summarize(
        validated_df, ["file_name"], file_bad_share="count(reason) / count(*)"
    )
    return lookup(get_rejected_lines(validated_df), rejection_rates_df, ["file_name"])


def infer_file_schemas(
    lines_df: DataFrame, file_keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Lines whose field count differs from the header's are ignored.
    """
    keys = list(file_keys)
    records_df = lookup(lines_df, _extract_headers(lines_df, keys), keys).withColumn(
        "fields", split_fields("line")
    )
    # Include the header line without counting it, so that header-only files keep their columns.
    cells_df = records_df.filter("line_no >= 1").selectExpr(
        *keys,
        "line_no > 1 as counted",
        "headings",
        "posexplode(if(size(fields) = size(headings), fields, null)) as (index, text)",
    )
    return summarize(
        cells_df.selectExpr(
            "*", "index + 1 as position", "headings[index] as column_name"
        ),
        [*keys, "position", "column_name"],
        inferred_type=infer_narrowest_type("text", "counted"),
        value_count=F.count_if(F.col("counted") & ~is_missing("text")),
        missing_count=F.count_if(F.col("counted") & is_missing("text")),
    )


def _extract_headers(lines_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return one header row per file, materialized to give Spark an accurate size estimate."""
    header_names = split_fields("line").alias("headings")
    return materialize(
        lines_df.filter("line_no = 1").select(*file_keys, header_names), "headers"
    )


def _with_headers(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    records_df = lines_df.filter("line_no > 1")
    if layout.headings:
        return records_df.withColumn("headings", F.lit(list(layout.headings)))
    return lookup(records_df, _extract_headers(lines_df, ["file_name"]), ["file_name"])


def _get_header_names(layout: FileLayout) -> Mapping[str, str]:
    return {name: FILE_HEADER_NAMES.get(name, name) for name in layout.schema.names}


def _get_field(header_name: str) -> Column:
    return F.expr(
        f"get(fields, int(array_position(headings, {string_literal(header_name)})) - 1)"
    )


def _build_rejection_reason(layout: FileLayout) -> Column:
    reason = (
        F.when(F.expr("line = ''"), "empty")
        .when(F.expr("line = array_join(headings, ',')"), "header")
        .when(
            F.expr("(array_size(fields) = array_size(headings)) is not true"),
            "malformed",
        )
    )
    for name, header_name in _get_header_names(layout).items():
        is_invalid = F.isnull(name)
        if name not in layout.required:
            is_invalid &= ~is_missing(f"text_{name}")
        reason = reason.when(is_invalid, header_name)
    return reason
