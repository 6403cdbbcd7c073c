"""Data profiling for any table: shape, null counts, value frequencies and summary statistics."""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, TimestampNTZType

from wattloom.functions.sql import quote_identifier, string_literal
from wattloom.operators.frames import small_frame, summarize_each
from wattloom.operators.joins import lookup
from wattloom.operators.quantiles import exact_quantiles
from wattloom.sources.workspace import materialize

FIVE_NUMBER_SUMMARY = {
    "min_value": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "max_value": 1.0,
}


def null_counts(
    frame: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute `row_count` and `null_count` per group and `column_name` in a single pass.

    If given, `weight` names a column of frequency weights.
    """

    def build_weighted_exprs(name: str) -> dict[str, str]:
        null_count_expr = (
            f"sum({weight}) filter (where {quote_identifier(name)} is null)"
        )
        return {
            "row_count": f"nvl(sum({weight}), 0)",
            "null_count": f"nvl({null_count_expr}, 0)",
        }

    build_exprs = build_weighted_exprs if weight else _null_count_exprs
    return summarize_each(
        frame, keys, "column_name", {name: build_exprs(name) for name in columns}
    )


def observe_null_counts(
    write: Callable[[DataFrame], object],
    frame: DataFrame,
    columns: Sequence[str],
    key: str | None = None,
    key_values: Sequence[int] = (),
) -> DataFrame:
    """Call `write` on the DataFrame and return the `null_counts` observed during the write.

    If `key` is given, counts are grouped by `key_values`, a small set of integers.

    The write tasks collect the metrics. Spark uses one successful attempt per task, so failed or
    repeated attempts do not affect the counts.
    """
    group_filters = (
        {(value,): f"{quote_identifier(key)} = {value}" for value in key_values}
        if key
        else {(): "true"}
    )
    predicates = ["true", *(f"{quote_identifier(name)} is null" for name in columns)]
    # In observed metrics, count_if is several times slower than count(if(...)).
    count_exprs = (
        f"count(if({g} and {predicate}, 1, null))"
        for g in group_filters.values()
        for predicate in predicates
    )
    observation = Observation()
    write(
        frame.observe(observation, F.expr(f"array({', '.join(count_exprs)}) as counts"))
    )
    observed_counts = batched(observation.get["counts"], len(predicates))
    rows = [
        (*group, name, row_count, null_count)
        for group, (row_count, *counts) in zip(group_filters, observed_counts)
        for name, null_count in zip(columns, counts)
    ]
    fields = "column_name string, row_count bigint, null_count bigint"
    schema = (
        f"{quote_identifier(key)} {dict(frame.dtypes)[key]}, {fields}"
        if key
        else fields
    )
    return small_frame(frame.sparkSession, rows, schema)


def column_profile(frame: DataFrame) -> DataFrame:
    """Return each column's position, type, null and exact distinct counts, and the table shape."""
    agg_exprs = {
        name: {
            "position": str(position),
            "data_type": string_literal(data_type),
            "column_count": str(len(frame.columns)),
            **_null_count_exprs(name),
            "distinct_count": f"count(distinct {quote_identifier(name)})",
        }
        for position, (name, data_type) in enumerate(frame.dtypes, start=1)
    }
    return summarize_each(frame, (), "column_name", agg_exprs)


def _null_count_exprs(name: str) -> dict[str, str]:
    return {
        "row_count": "count(*)",
        "null_count": f"count(*) - count({quote_identifier(name)})",
    }


def column_statistics(frame: DataFrame) -> DataFrame:
    """Return each column's position, type, counts, and numeric, timestamp or string statistics."""

    def build_exprs(position: int, field: StructField) -> dict[str, str]:
        def cast_or_null(expected_type: type, sql_type: str) -> str:
            value = (
                quote_identifier(field.name)
                if isinstance(field.dataType, expected_type)
                else "null"
            )
            return f"cast({value} as {sql_type})"

        numeric_expr = cast_or_null(NumericType, "double")
        ts_expr = cast_or_null(TimestampNTZType, "timestamp_ntz")
        return {
            "position": str(position),
            "data_type": string_literal(field.dataType.simpleString()),
            "value_count": f"count({quote_identifier(field.name)})",
            "missing_count": f"count_if({quote_identifier(field.name)} is null)",
            "min_number": f"min({numeric_expr})",
            "max_number": f"max({numeric_expr})",
            "mean_number": f"avg({numeric_expr})",
            "first_ts": f"min({ts_expr})",
            "last_ts": f"max({ts_expr})",
            "text_length": f"sum(length({cast_or_null(StringType, 'string')}))",
        }

    agg_exprs = {
        field.name: build_exprs(i, field)
        for i, field in enumerate(frame.schema, start=1)
    }
    return summarize_each(frame, (), "column_name", agg_exprs)


def value_frequencies(
    frame: DataFrame, columns: Sequence[str], owner: str
) -> DataFrame:
    """Count occurrences of each column's values, cast to string and including null.

    `row_count` is the number of rows with the value; `owner_count` is the number of distinct
    `owner` values among those rows.
    """
    counts_df = frame.groupBy(owner, *columns).count()
    string_columns = [F.col(name).cast("string").alias(name) for name in columns]
    return (
        counts_df.unpivot([owner, "count"], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct(owner).alias("owner_count"),
        )
    )


def describe(
    frame: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles per group and numeric column.

    Unlike `DataFrame.summary`, the quartiles are exact and interpolated. The input is scanned once
    to build a histogram, from which all statistics are derived.
    """
    group_keys = [*keys, "column_name"]
    double_columns = [F.col(name).cast("double").alias(name) for name in columns]
    unpivoted_df = frame.unpivot(list(keys), double_columns, "column_name", "value")
    histogram = unpivoted_df.groupBy(*group_keys, "value").agg(
        F.count("*").alias("frequency")
    )
    histogram = materialize(histogram, "histogram")
    quartiles = exact_quantiles(
        histogram.dropna(subset="value"), group_keys, FIVE_NUMBER_SUMMARY
    )

    # Center on the median for numerical stability when values are large and variance is small.
    offset = F.col("value") - F.col("median")
    count = F.expr("sum(if(value is null, 0, frequency))")
    mean_offset = F.try_divide(F.sum(F.col("frequency") * offset), count)
    sum_of_squares = (
        F.sum(F.col("frequency") * offset * offset) - count * mean_offset * mean_offset
    )
    return (
        lookup(histogram, materialize(quartiles, "quartiles"), group_keys)
        .groupBy(*group_keys, *FIVE_NUMBER_SUMMARY)
        .agg(
            count.alias("value_count"),
            (F.col("median") + mean_offset).alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, count - 1)).alias("stddev"),
        )
        .select(*group_keys, "value_count", "mean", "stddev", *FIVE_NUMBER_SUMMARY)
    )
