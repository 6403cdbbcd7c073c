"""Tables with one row per reading are stored compactly."""

from tests.support import assert_same_rows, collect_rows
from tests.test_example_files import iter_column_chunks
from wattloom.plans.features import training_table
from wattloom.sources.inputs import Inputs


def test_training_table_stores_only_required_columns(spark, odd_folder):
    tables = Inputs(spark, odd_folder).training
    columns = ["square_feet_profile", "meter_reading"]
    (full_df, limits), (pruned_df, pruned_limits) = (
        training_table(*tables, c) for c in ((), columns)
    )
    stored_columns = {
        chunk["path_in_schema"] for chunk in iter_column_chunks(pruned_df.inputFiles())
    }
    assert (
        stored_columns == {"square_feet", "meter_reading"} and pruned_limits == limits
    )
    assert_same_rows(collect_rows(pruned_df), collect_rows(full_df, *columns))
