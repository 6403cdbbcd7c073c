"""Tests for declared timestamp formats and per-file CSV reader selection."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, collect_rows, settings
from wattloom.jobs.features import TrainingFeatures
from wattloom.jobs.ingest import load_csv_sources
from wattloom.schema import build_schema
from wattloom.sources import csv_files
from wattloom.sources.csv_files import (
    SINGLE_LINE_FORMAT,
    CsvFormat,
    read_csv,
    read_csv_inferred,
)

METER_TS_SCHEMA = build_schema("meter", "ts")
NOTES_SCHEMA = StructType().add("id", "long").add("note", "string")
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm"
MORNING_TS = datetime(2016, 10, 4, 7)


def read_csv_timestamp(spark, folder, pattern, text):
    (folder / "a.csv").write_text(f"meter,timestamp\n0,{text}\n")
    csv_format = CsvFormat({"ts": pattern}, spans_lines=False)
    return read_csv(spark, str(folder), METER_TS_SCHEMA, declared=csv_format).first().ts


@pytest.mark.parametrize(
    ("pattern", "text", "expected"),
    [
        ("yyyy-MM-dd", "2016-10-04", datetime(2016, 10, 4)),
        ("yyyy-MM-dd HH:mm", "2016-10-04 07:00", MORNING_TS),
        (DAY_FIRST_FORMAT, "04/10/2016 07:00", MORNING_TS),
        ("M/d/yyyy h:mm a", "4/10/2016 7:05 PM", datetime(2016, 4, 10, 19, 5)),
        ("yyyy-MM-dd['T'HH:mm'Z']", "2016-10-04T07:00Z", MORNING_TS),
        ("yyyy-MM-dd[ HH:mm]", "1582-10-10", datetime(1582, 10, 10)),
        # This time falls in a daylight saving gap in the session time zone.
        (DAY_FIRST_FORMAT, "16/10/2016 00:30", datetime(2016, 10, 16, 0, 30)),
        (DAY_FIRST_FORMAT, "", None),
        (DAY_FIRST_FORMAT, "NA", None),
    ],
)
def test_parses_timestamp_in_declared_format(spark, tmp_path, pattern, text, expected):
    assert read_csv_timestamp(spark, tmp_path, pattern, text) == expected


# These timestamps are intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "31/09/2016 07:00",
        "04/13/2016 07:00",
        "04/10/2016 24:00",
        "04/10/2016",
        "4/10/2016 07:00",
    ]
    + [
        "04/10/2016 07:00:00",
        "2016-10-04 07:00:00",
        "04/10/16 07:00",
        " 04/10/2016 07:00",
        "now",
    ],
)
def test_rejects_malformed_or_out_of_range_timestamp(spark, tmp_path, text):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(Exception, match=f"unreadable ts: {text}"):
            read_csv_timestamp(spark, tmp_path, DAY_FIRST_FORMAT, text)


@pytest.mark.parametrize(
    "pattern", ["yyyy-mm-dd", "HH:mm", "d/M/y hh:mm", "d/M/y HHXXX", ""]
)
def test_rejects_lossy_timestamp_format(spark, tmp_path, pattern):
    with pytest.raises(ValueError, match="format"):
        read_csv_timestamp(spark, tmp_path, pattern, "")


def test_sources_with_different_timestamp_formats_load_into_one_table(spark, tmp_path):
    sources = {}
    for name, pattern in {
        "east.csv": DAY_FIRST_FORMAT,
        "west.csv": "MM/dd/yyyy HH:mm",
    }.items():
        (tmp_path / name).write_text("ts,meter\n" + "04/10/2016 07:00,1\n" * 2)
        sources[f"{tmp_path}/{name}"] = CsvFormat({"ts": pattern})
    loaded_df = load_csv_sources(
        spark, sources, METER_TS_SCHEMA, f"{tmp_path}/out", keep_text=["ts"]
    )
    timestamps = [MORNING_TS, datetime(2016, 4, 10, 7)] * 2
    assert_same_rows(
        collect_rows(loaded_df), [(1, ts, "04/10/2016 07:00") for ts in timestamps]
    )
    with pytest.raises(ValueError, match="hold no times"):
        read_csv(
            spark,
            f"{tmp_path}/east.csv",
            METER_TS_SCHEMA,
            declared=CsvFormat({"meter": DAY_FIRST_FORMAT}),
        )


@pytest.mark.parametrize("schema", [NOTES_SCHEMA, None], ids=["declared", "inferred"])
def test_only_multiline_file_is_read_in_single_partition(spark, tmp_path, schema):
    (tmp_path / "plain.csv").write_text("id,note\n" + '1,"a, b"\n' * 500)
    (tmp_path / "it's 100% odd.csv").write_text("id,note\n" + '2,"a\nb"\n' * 500)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        path = str(tmp_path)
        notes_df = (
            read_csv(spark, path, schema) if schema else read_csv_inferred(spark, path)
        )
        rows = collect_rows(notes_df.withColumn("task", F.spark_partition_id()))
    assert_same_rows([row[:2] for row in rows], [(1, "a, b"), (2, "a\nb")] * 500)
    single_line_tasks, multiline_tasks = (
        {task for row_id, _, task in rows if row_id == file_id} for file_id in (1, 2)
    )
    assert len(single_line_tasks) > 3 and len(multiline_tasks) == 1


def test_avoids_redundant_file_scans(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text('id,note\n1,"a, b"\n\n')
    with monkeypatch.context() as patch:
        patch.delattr(csv_files, "_lines")
        declared_df = read_csv(
            spark, str(tmp_path), NOTES_SCHEMA, declared=SINGLE_LINE_FORMAT
        )
    with monkeypatch.context() as patch:
        patch.delattr(csv_files, "_types_of")
        inferred_df = read_csv_inferred(spark, str(tmp_path))
    assert inferred_df.dtypes == declared_df.dtypes
    assert collect_rows(declared_df) == collect_rows(inferred_df) == [(1, "a, b")]


@pytest.mark.parametrize(
    ("other_file", "types"),
    [
        ("a,b\n", ["bigint", "bigint"]),
        ('a,b\n1.5,"x\n2,3"\n', ["double", "string"]),
        ("a,b\na,b\n", ["string", "string"]),
        ('a,b\n4,5" by 6"\n', ["bigint", "string"]),
    ],
    ids=["no records", "line break", "header as a record", "stray quotes"],
)
def test_schema_inference_includes_irregular_files(spark, tmp_path, other_file, types):
    (tmp_path / "regular.csv").write_text("a,b\n1,2\n")
    (tmp_path / "other.csv").write_text(other_file)
    assert [
        dtype for _, dtype in read_csv_inferred(spark, str(tmp_path)).dtypes
    ] == types


def test_header_can_contain_newline(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"a\nb",c\n1,x\n')
    assert read_csv_inferred(spark, str(tmp_path)).dtypes == [
        ("a\nb", "bigint"),
        ("c", "string"),
    ]
