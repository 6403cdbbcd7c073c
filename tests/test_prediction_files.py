"""Test writing prediction CSVs as preformatted lines and parsing them without quote handling."""

from pathlib import Path

import pytest
from pyspark.sql.types import DoubleType

from tests.support import timestamp_at, collect_rows
from wattloom.functions.csv_text import parse_field
from wattloom.operators.frames import small_frame
from wattloom.sources import csv_files


@pytest.mark.parametrize(
    "heading", ["use_ Café/bar ", 'use_a\\"b"', "use_a,b", "use_a\nb\tc"]
)
def test_preformatted_lines_are_byte_identical_to_per_field_output(
    spark, tmp_path, heading
):
    rows = [
        (2**62, timestamp_at(0.0001), 0.1 + 0.2, "test"),
        (None,) * 4,
        (-1, None, 1e-300, "test"),
    ]
    df = small_frame(spark, rows, "k bigint, ts timestamp_ntz, v double, side string")
    df = df.withColumnRenamed("v", heading).coalesce(1)

    def write_and_read_bytes(output_dir, plain_columns):
        csv_files.write_csv(df, str(output_dir), plain=plain_columns)
        return [file.read_bytes() for file in Path(output_dir).glob("*.csv")]

    assert write_and_read_bytes(tmp_path / "lines", ["side"]) == write_and_read_bytes(
        tmp_path / "fields", []
    )


def test_parse_field_returns_null_on_double_overflow(spark):
    text_df = small_frame(
        spark, [("9" * 308,), ("1" + "0" * 308,), ("9" * 309,)], "text string"
    )
    parsed_df = text_df.select(parse_field("text", DoubleType()))
    assert collect_rows(parsed_df) == [(1e308,), (1e308,), (None,)]
