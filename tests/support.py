"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import math
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np

from wattloom.operators.frames import small_frame
from wattloom.operators.ordering import MIN_SLICE_ROWS_SETTING
from wattloom.schema import INPUT_SCHEMAS

# Force the large-data code paths on small tables: slice groups and disable auto-broadcast joins.
LARGE_DATA_CONF = {
    MIN_SLICE_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def timestamp_at(hours, day="2016-01-01"):
    return datetime.fromisoformat(day) + timedelta(hours=hours)


def table(spark, name, rows):
    """Build an input table from tuples, padding missing trailing columns with nulls."""
    schema = INPUT_SCHEMAS[name]
    return small_frame(
        spark, [(*row, *[None] * (len(schema) - len(row))) for row in rows], schema
    )


def collect_rows(frame, *columns):
    return [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def crash_before_commit(job, batch_number):
    """Return a streaming job that fails after writing the given batch, before Spark commits it."""

    def store_then_crash(batch_df, batch_id):
        job.store_batch(batch_df, batch_id)
        if batch_id == batch_number:
            raise RuntimeError("simulated crash")

    return replace(job, store_batch=store_then_crash)


def run_sql(folder, sql):
    """Run a DuckDB query over the tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(str(Path(folder, f"{name}.parquet"))).create_view(
                name
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(frame, folder, sql):
    columns, expected = run_sql(folder, sql)
    assert frame.columns == columns
    assert_same_rows(collect_rows(frame), expected)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(found, wanted), f"{found} should be {wanted}"


def _sort_key(value):
    """Return a sort key that treats 1 and 1.0 as equal and ignores floating-point noise."""
    if isinstance(value, tuple | list):
        return 3, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 2, float(np.float32(value + 1)) - 1
    return (0,) if value is None else (2, value)


def _values_match(found, wanted):
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
