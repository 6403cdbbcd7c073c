"""Test that approximate queries match exact results within their stated error bounds."""

import numpy as np
import pytest

from tests.support import run_sql
from wattloom.queries import profiles


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_rank_within_error(estimate, values, probability, error):
    assert estimate in values
    assert np.mean(np.array(values) < estimate) <= probability + error
    assert np.mean(np.array(values) <= estimate) >= probability - error


def test_approx_daily_distinct_counts_are_within_tolerance(spark, folder):
    _, exact_rows = run_sql(
        folder,
        """SELECT meter, ts::DATE, count(*), count(DISTINCT building_id), count(DISTINCT ts),
                  count(DISTINCT meter_reading) FROM readings GROUP BY ALL ORDER BY ALL""",
    )
    approx_rows = sorted(profiles.approx_daily_distincts(spark, folder).collect())
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
