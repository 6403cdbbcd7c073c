"""Row numbering within ordered groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.frames import summarize
from wattloom.operators.ordering import (
    GroupOrder,
    unbounded_window,
    preceding_window,
    running_window,
)


def with_positions(
    df: DataFrame, order: GroupOrder, weight: str | None = None
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`.

    If `weight` is given, each row counts as that many identical rows, and `position` is the index
    of the first.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    tagged_df = order.tag(df)
    ranked_df = tagged_df.withColumns(
        {
            "position": F.sum(row_weight).over(running_window(order.within_slice))
            - row_weight,
            "group_size": F.sum(row_weight).over(unbounded_window(order.within_slice)),
        }
    )
    if not order.is_sliced:
        return ranked_df
    slice_sizes = summarize(
        tagged_df.filter(order.crowded), order.slice_keys, _rows=F.sum(row_weight)
    )
    slice_offsets = slice_sizes.select(
        *order.slice_keys,
        F.sum("_rows").over(preceding_window(order.across_slices)).alias("_offset"),
        F.sum("_rows").over(unbounded_window(order.across_slices)).alias("_total"),
    )
    return ranked_df.join(slice_offsets, order.slice_keys, "left").select(
        *df.columns,
        (F.col("position") + F.coalesce("_offset", F.lit(0))).alias("position"),
        F.coalesce("_total", "group_size").alias("group_size"),
    )
