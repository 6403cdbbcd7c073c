"""Cyclical month, day and hour encodings use lookup tables that match the computed values."""

import pytest

from tests.support import collect_rows
from wattloom.functions.cyclical import cosine, sine
from wattloom.plans.features import CYCLES, with_calendar


@pytest.mark.parametrize("cycle", ["month", "day", "hour"])
def test_cyclical_features_avoid_per_row_trigonometry(spark, capsys, cycle):
    ts_expr = "timestamp_ntz '2016-01-01' + interval 1 hour * nullif(id, 0) as ts"
    hourly_df = spark.range(366 * 24).selectExpr(ts_expr, "2000 as year_built")
    calendar_df = with_calendar(hourly_df, {cycle: CYCLES[cycle]})
    calendar_df.explain()
    assert "SIN(" not in capsys.readouterr().out
    expected = collect_rows(calendar_df, sine(*CYCLES[cycle]), cosine(*CYCLES[cycle]))
    assert repr(collect_rows(calendar_df, f"{cycle}_sin", f"{cycle}_cos")) == repr(
        expected
    )
