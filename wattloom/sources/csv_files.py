"""Lossless reading and writing of tables as CSV files with headers."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wattloom.functions.csv_text import (
    INFERRED_TYPES,
    is_missing,
    infer_narrowest_type,
    parse_field,
    split_fields,
)
from wattloom.functions.sql import string_literal
from wattloom.operators.frames import summarize
from wattloom.schema import FILE_HEADER_NAMES
from wattloom.sources import filesystem

# A multiline CSV file is read by a single task, so cap the file size.
ROWS_PER_FILE = 2_000_000

# RFC 4180: quotes inside a field are doubled, and spaces belong to the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A preformatted line is written as one field, so nothing in it may act as a delimiter or quote.
_PREFORMATTED_LINE_OPTIONS = _CSV_OPTIONS | {"sep": "\t", "quote": "", "escape": ""}
_SIMPLE_HEADER_PATTERN = re.compile(r"\w[^\x00-\x1f]*")

_FILE_PATH_COLUMN = "_metadata.file_path"
_UNBALANCED_QUOTES_EXPR = (
    """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
)


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options declared by the data provider rather than inferred.

    `times` maps timestamp columns to Spark datetime patterns, such as "dd/MM/yyyy HH:mm", or
    "yyyy-MM-dd[ HH:mm]" where the time of day is optional.

    `spans_lines` indicates whether quoted fields may contain line breaks, which makes a file
    unsplittable. If it is None, an initial scan detects the multiline files.
    """

    times: Mapping[str, str] = MappingProxyType({})
    spans_lines: bool | None = None


SINGLE_LINE_FORMAT = CsvFormat(spans_lines=False)


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    plain: Sequence[str] = (),
) -> None:
    """Write `df` as CSV, overwriting `path`. Nulls become empty fields.

    A sorted DataFrame keeps its order when the output files are read in file name order.

    Numbers, timestamps and the string columns listed in `plain` never need quoting. Rows with only
    such fields are preformatted as single lines to avoid per-field overhead in the writer.
    """
    filesystem.require_safe_overwrite(df.sparkSession, path)
    text, options = _cast_to_strings(df), _CSV_OPTIONS
    if not partition_by and _needs_no_quotes(df.schema, plain):
        positional_df = _with_positional_names(text)
        line = F.concat_ws(
            ",", *(F.nvl(name, F.lit("")) for name in positional_df.columns)
        )
        header = ",".join(map(_quote_field, df.columns))
        text = positional_df.select(line).toDF(header)
        options = _PREFORMATTED_LINE_OPTIONS
    writer = text.write.options(**options, maxRecordsPerFile=ROWS_PER_FILE)
    writer.mode("overwrite").partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] = (),
    declared: CsvFormat = CsvFormat(),
    keep_text: Sequence[str] = (),
) -> DataFrame:
    """Read the columns in `schema` by name, converting all missing-value markers to null.

    A missing column raises immediately. A value that `parse_field` rejects, a missing value in a
    `required` column, or a header mismatch between files fails the job at execution time.
    The raw string of each column in `keep_text` is also returned, as NAME_text.
    """
    text = _read_as_text(spark, path, declared.spans_lines)
    return _parse_columns(text, schema, path, declared, required, keep_text)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    times: Sequence[str] = (),
    declared: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read CSV files, inferring for each column the narrowest type that fits all its values.

    Columns listed in `times` or with a declared format are parsed as timestamp_ntz; an unparseable
    value fails the job. A single scan infers the types and detects multiline files.
    Only multiline or otherwise irregular files need a second scan.
    """
    if declared.spans_lines is None:
        files = _profile_files(spark, path)
        whole = [file.name for file in files if file.spans_lines]
        text, inferred = _read_by_file(spark, path, whole), [
            f.types for f in files if f.is_regular
        ]
        if irregular_files := [file.name for file in files if not file.is_regular]:
            inferred.append(
                _types_of(_read_by_file(spark, path, whole, irregular_files))
            )
    else:
        text = _read_as_text(spark, path, declared.spans_lines)
        inferred = [_types_of(text)]

    inferred = list(filter(None, inferred)) or [["double"] * len(text.columns)]
    widest_types = (
        max(candidates, key=INFERRED_TYPES.index) for candidates in zip(*inferred)
    )
    types = dict(zip(text.columns, widest_types))
    types |= dict.fromkeys([*times, *declared.times], "timestamp_ntz")
    schema = StructType(
        [StructField(name, DataType.fromDDL(types[name])) for name in types]
    )
    return _parse_columns(text, schema, path, declared)


def _needs_no_quotes(schema: StructType, plain: Sequence[str]) -> bool:
    """Check for multiple columns, all with unique, simple names and values that need no quoting."""
    return 1 < len(schema) == len({name.lower() for name in schema.names}) and all(
        _SIMPLE_HEADER_PATTERN.fullmatch(field.name)
        and (
            field.name in plain
            or isinstance(field.dataType, NumericType | TimestampNTZType)
        )
        for field in schema
    )


def _quote_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text


def _read_as_text(
    spark: SparkSession, path: str, spans_lines: bool | None
) -> DataFrame:
    if spans_lines is not None:
        return _cast_to_strings(_build_reader(spark, spans_lines).csv(path))
    multiline_df = (
        _lines(spark, path).filter(_UNBALANCED_QUOTES_EXPR).select("name").distinct()
    )
    return _read_by_file(spark, path, [file.name for file in multiline_df.collect()])


def _read_by_file(
    spark: SparkSession,
    path: str,
    whole: Sequence[str],
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read the files in `whole` in multiline mode (one task each) and all others in splits.

    Spark pushes file path filters down to the file listing, so each reader opens only its files.
    """
    file_filter = F.lit(True) if only is None else _is_in_files(only)
    df = _build_reader(spark, bool(whole)).csv(path).filter(file_filter)
    if whole:
        single_line_df = (
            _build_reader(spark, False).schema(df.schema).csv(path).filter(file_filter)
        )
        df = df.filter(_is_in_files(whole)).union(
            single_line_df.filter(~_is_in_files(whole))
        )
    # Partition discovery infers types for partition columns, so cast them back to strings.
    return _cast_to_strings(df)


def _profile_files(spark: SparkSession, path: str) -> list[Row]:
    """Return each file's `spans_lines` flag and inferred column `types` (null without records).

    Types are reliable if `is_regular`: the header occurs once and all lines match its field count.
    """
    df = _build_reader(spark, False).csv(path)
    headers = df.columns
    positional_names = _with_positional_names(df).columns
    lines_df = _lines(spark, path).filter(r"value rlike '[^\\x00-\\x20]'")
    fields_df = lines_df.withColumn("fields", split_fields("value")).selectExpr(
        "name",
        f"{_UNBALANCED_QUOTES_EXPR} as leaves_quote_open",
        f"array_size(fields) <=> {len(headers)} as fits",
        f"not fields <=> array({', '.join(map(string_literal, headers))}) as is_record",
        *(
            f"get(fields, {position}) as {name}"
            for position, name in enumerate(positional_names)
        ),
    )
    types = F.array(
        *(infer_narrowest_type(name, "is_record") for name in positional_names)
    )
    return summarize(
        fields_df,
        ["name"],
        spans_lines="bool_or(leaves_quote_open)",
        is_regular="bool_and(fits) and count_if(not is_record) = 1",
        types=F.when(F.bool_or("is_record"), types),
    ).collect()


def _types_of(text: DataFrame) -> list[str] | None:
    positional_df = _with_positional_names(text)
    types = F.array(*map(infer_narrowest_type, positional_df.columns))
    return positional_df.agg(F.when(F.count("*") > 0, types)).first()[0]


def _build_reader(spark: SparkSession, spans_lines: bool) -> DataFrameReader:
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(**_CSV_OPTIONS, **strict_options, multiLine=spans_lines)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.option("recursiveFileLookup", True).text(path)
    return lines_df.selectExpr(f"{_FILE_PATH_COLUMN} as name", "value")


def _is_in_files(files: Sequence[str]) -> Column:
    return F.expr(f"{_FILE_PATH_COLUMN} in ({', '.join(map(string_literal, files))})")


def _cast_to_strings(df: DataFrame) -> DataFrame:
    fields_df = _with_positional_names(df)
    return fields_df.selectExpr(*(f"string({col})" for col in fields_df.columns)).toDF(
        *df.columns
    )


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns to _0, _1, ... for use in expressions, since headers can contain any text."""
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))


def _parse_columns(
    text: DataFrame,
    schema: StructType,
    path: str,
    declared: CsvFormat,
    required: Sequence[str] = (),
    keep_text: Sequence[str] = (),
) -> DataFrame:
    headers = {
        name: name if name in text.columns else FILE_HEADER_NAMES.get(name)
        for name in schema.names
    }
    missing_columns = [
        name for name, header in headers.items() if header not in text.columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    ts_columns = [
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]
    if unmatched := declared.times.keys() - {
        *ts_columns,
        *map(headers.get, ts_columns),
    }:
        raise ValueError(
            f"a time format is declared for {sorted(unmatched)}, which hold no times"
        )
    source_columns = {
        name: f"_{text.columns.index(header)}" for name, header in headers.items()
    }

    def parse_column(field: StructField) -> Column:
        name = field.name
        source = source_columns[field.name]
        pattern = declared.times.get(name, declared.times.get(headers[name]))
        message = string_literal(f"unreadable {name}: ")
        parse_error = F.expr(f"raise_error({message} || nvl({source}, 'nothing'))")
        value = F.coalesce(
            parse_field(source, field.dataType, True, pattern), parse_error
        )
        return (
            value if name in required else F.when(~is_missing(source), value)
        ).alias(name)

    raw_columns = (
        F.col(source_columns[name]).alias(f"{name}_text") for name in keep_text
    )
    return _with_positional_names(text).select(*map(parse_column, schema), *raw_columns)
