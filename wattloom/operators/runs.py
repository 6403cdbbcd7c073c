"""Detection of runs of consecutive equal values in ordered groups (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattloom.operators.ordering import GroupOrder, running_window
from wattloom.sources.workspace import materialize


def value_runs(
    df: DataFrame, order: GroupOrder, value_col: str, keep: Column
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same non-null value, filtered by `keep`.

    `order` must have a single sort column that is unique within each group. Each output row has
    the group keys, `run_start` and `run_end` from the sort column, `value_col` and `run_rows`.
    The `keep` predicate may reference any of these.
    """
    [time_col] = order.order
    output_columns = [*order.keys, "run_start", "run_end", value_col, "run_rows"]
    runs = _runs_within_slices(order.tag(df), order.within_slice, time_col, value_col)
    if not order.is_sliced:
        return runs.filter(keep).select(*output_columns)
    # Only the first and last run of a slice can continue in another slice.
    is_boundary_run = order.crowded & (F.col("_opens_slice") | F.col("_closes_slice"))
    candidate_runs = materialize(runs.filter(keep | is_boundary_run), "runs")
    merged_runs = _merge_adjacent_runs(
        candidate_runs.filter(is_boundary_run), order, value_col
    )
    complete_runs = candidate_runs.filter(~is_boundary_run).select(*output_columns)
    return complete_runs.unionByName(merged_runs.select(*output_columns)).filter(keep)


def _runs_within_slices(
    df: DataFrame, window: WindowSpec, time_col: str, value_col: str
) -> DataFrame:
    numbered_df = df.withColumns(
        {
            "_number": F.row_number().over(window),
            "_previous": F.lag(value_col).over(window),
            "_next": F.lead(value_col).over(window),
        }
    )

    def get_run_start_value(name: str) -> Column:
        is_run_start = ~F.col(value_col).eqNullSafe(F.col("_previous"))
        return F.last(F.when(is_run_start, F.col(name)), True).over(
            running_window(window)
        )

    return (
        numbered_df.withColumns(
            {
                "run_start": get_run_start_value(time_col),
                "_from": get_run_start_value("_number"),
            }
        )
        .filter(~F.col(value_col).eqNullSafe(F.col("_next")))
        .withColumns(
            {
                "run_end": F.col(time_col),
                "run_rows": (F.col("_number") - F.col("_from") + 1).cast("bigint"),
                "_opens_slice": F.col("_from") == 1,
                "_closes_slice": F.isnull("_next"),
            }
        )
    )


def _merge_adjacent_runs(
    boundary_runs: DataFrame, order: GroupOrder, value_col: str
) -> DataFrame:
    window = Window.partitionBy(*order.keys).orderBy("run_start")
    is_continuation = F.col("_opens_slice") & F.col(value_col).eqNullSafe(
        F.lag(value_col).over(window)
    )
    return (
        boundary_runs.withColumn("_is_new", ~is_continuation)
        .withColumn("_run", F.count_if("_is_new").over(running_window(window)))
        .groupBy(*order.keys, "_run", value_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_rows").alias("run_rows"),
        )
    )
