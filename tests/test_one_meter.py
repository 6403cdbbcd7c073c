"""Building the training table for one meter fills and stores only that meter's rows."""

from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows, settings
from wattloom.plans.features import training_table
from wattloom.sources.inputs import Inputs


def test_single_meter_table_has_only_its_rows_and_global_size_limits(spark, odd_folder):
    tables = Inputs(spark, odd_folder).training
    full_df, limits = training_table(*tables)
    with settings(spark, LARGE_DATA_CONF):
        meter_df, meter_limits = training_table(*tables, meter=1)
    expected = collect_rows(full_df.filter("meter = 1"))
    assert meter_limits == limits
    assert_same_rows(collect_rows(meter_df), expected)
    assert (
        0
        < spark.read.parquet(*meter_df.inputFiles()).count()
        == len(expected)
        < full_df.count()
    )
