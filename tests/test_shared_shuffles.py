"""Test that filling sliced groups reuses a shuffle for the rows and cross-slice carry values."""

import re

from tests.support import settings
from tests.test_skew import HOT_KEY_EXPR, ROW_COUNT
from wattloom.operators.fills import fill_nulls_in_order
from wattloom.operators.ordering import MIN_SLICE_ROWS_SETTING, GroupOrder
from wattloom.sources.workspace import materialize


def test_fill_of_skewed_groups_reuses_deduplication_exchange(spark, capsys):
    df = spark.range(ROW_COUNT).selectExpr(
        HOT_KEY_EXPR, "id as t", "nullif(id % 7, 1) as v"
    )
    df = materialize(df, "rows")
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 100}):
        order = GroupOrder.balanced(df, ["k"], ["t"])
    filled_df = fill_nulls_in_order(order.distinct(df), order, ["v"])
    assert all(row.v is not None for row in filled_df.collect() if row.k == 0)
    filled_df.explain()
    assert re.search(r"ReusedExchange \[k#\w+, t#\w+, v#\w+\]", capsys.readouterr().out)
