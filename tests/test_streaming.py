"""Tests that streaming jobs match batch results despite out-of-order data and crashes."""

import math
import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.support import assert_matches_sql, timestamp_at, crash_before_commit, table
from wattloom.queries.sql import load_statement
from wattloom.sources.inputs import Inputs
from wattloom.sources.stored import AppendTable, KeyedTable
from wattloom.streaming.catalog import STREAMS


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_out_of_order_rows_and_crash(
    spark, odd_folder, tmp_path, name
):
    stream_type = STREAMS[name]
    tables = odd_tables.generate_tables()
    for table in stream_type.followed:
        (tmp_path / table).mkdir()
        for part in range(3):
            rows = tables[table][part::3]
            odd_tables.write_parquet(tmp_path / table / f"{part}.parquet", table, rows)

    def create_job():
        source_paths = {table: str(tmp_path / table) for table in stream_type.followed}
        inputs = Inputs(spark, odd_folder, paths=source_paths)
        return stream_type.on(inputs, f"{tmp_path}/output", files_per_batch=1)

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        crash_before_commit(create_job(), batch_number=1).catch_up()
    assert_matches_sql(
        create_job().catch_up(), odd_folder, load_statement(f"stream_{name}")
    )


@pytest.fixture
def days_read(monkeypatch):
    """Record the day of the month of each date partition read from the stored tables."""
    days = set()

    def read_and_record_days(table, *args):
        df = original_read(table, *args)
        days.update(
            map(int, re.findall(r"=2016-01-(\d\d)/", " ".join(df.inputFiles())))
        )
        return df

    original_read = AppendTable.read
    for table_class in (AppendTable, KeyedTable):
        monkeypatch.setattr(table_class, "read", read_and_record_days)
    return days
