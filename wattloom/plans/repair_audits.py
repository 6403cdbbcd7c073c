"""Audit the merge and repair stages: row counts, null counts and observed versus filled values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import hours_between
from wattloom.functions.literals import nested_literal
from wattloom.operators.fills import fill_nulls_in_order
from wattloom.operators.frames import (
    summarize,
    summarize_each,
    union_all,
    union_labelled,
)
from wattloom.operators.profile import null_counts
from wattloom.plans.merge import (
    weather_without_buildings,
    mask_without_weather,
    with_context,
)
from wattloom.plans.repair import Timeline, with_forward_filled_readings
from wattloom.plans.silence import find_missing_hours
from wattloom.schema import (
    ATTRIBUTE_COLUMNS,
    CONTEXT_COLUMNS,
    FILLED_ATTRIBUTE_COLUMNS,
    READING_COLUMNS,
    REQUEST_COLUMNS,
    SERIES_KEY,
    WEATHER_MEASURES,
)
from wattloom.sources.workspace import materialize

TRAINING_COLUMNS = (*READING_COLUMNS, *CONTEXT_COLUMNS)
SCORING_COLUMNS = (*REQUEST_COLUMNS, *CONTEXT_COLUMNS)

# Fill stages in reporting order, mapped to the columns that each stage fills.
SCORING_FILL_STAGES = {
    "attributes_filled": FILLED_ATTRIBUTE_COLUMNS,
    "weather_filled": WEATHER_MEASURES,
}
TRAINING_FILL_STAGES = {"reading_filled": ("meter_reading",), **SCORING_FILL_STAGES}


def merge_row_counts(
    readings: DataFrame, weather: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Compute the `row_count` after each merge `step` without expanding building-weather pairs."""
    weather_counts = summarize(
        weather, ["site_id"], reports="count(*)", times="count(distinct ts)"
    )
    site_counts = weather_counts.join(
        summarize(buildings, ["site_id"], members="count(*)"), "site_id", "left"
    )
    distinct_readings = summarize(readings, READING_COLUMNS, copies="count(*)")
    partial_counts = union_all(
        [
            site_counts.selectExpr(
                "reports * coalesce(members, 1) as pairs",
                "times * coalesce(members, 1) as distinct_pairs",
                "if(members is null, times, 0) as weather_only",
            ),
            find_missing_hours(readings, weather, buildings).selectExpr(
                "1L as weather_only"
            ),
            with_context(distinct_readings, weather, buildings).select(
                "copies", "has_weather"
            ),
        ]
    )
    step_exprs = {
        "paired": "sum(pairs)",
        "paired_distinct": "sum(distinct_pairs)",
        "joined": "sum(coalesce(copies, weather_only))",
        "merged": "sum(coalesce(weather_only, 1))",
        "matched": "count(has_weather)",
        "weather_only": "sum(weather_only)",
        "reading_only": "count(copies) - count(has_weather)",
    }
    step_aggs = {
        step: {"row_count": f"coalesce({expr}, 0)"} for step, expr in step_exprs.items()
    }
    return summarize_each(partial_counts, (), "step", step_aggs)


def count_null_patterns(timeline: Timeline) -> DataFrame:
    """Count timeline rows by floor area and null pattern in a single pass.

    Training columns other than `square_feet` become true where non-null. This small aggregate is
    enough to derive both the training size limits and the null counts before filling.
    """
    unmatched_weather = weather_without_buildings(timeline.weather, timeline.buildings)
    flag_columns = (name for name in TRAINING_COLUMNS if name != "square_feet")
    patterns = union_all([timeline.in_context(), unmatched_weather]).selectExpr(
        *(f"if({name} is null, null, true) as {name}" for name in flag_columns),
        "square_feet",
        "has_weather",
        "placeholder > 0 as is_further_meter",
    )
    return materialize(
        summarize(patterns, patterns.columns, rows="count(*)"), "row-kinds"
    )


def training_null_report(
    null_patterns: DataFrame, final_counts: DataFrame
) -> DataFrame:
    """Report null counts per column after the merge, placeholder expansion and each fill stage.

    `final_counts` holds the `null_counts` of the repaired rows.
    """
    unfilled = mask_without_weather(null_patterns, *ATTRIBUTE_COLUMNS)
    # Before expansion, a missing hour is a single row with a null meter.
    merged_meter = F.expr("if(is_further_meter is null, meter, null)")
    stages = {
        "merged": unfilled.filter("is_further_meter is not true").withColumn(
            "meter", merged_meter
        ),
        "expanded": unfilled.filter("meter is not null"),
    }
    counts = {
        s: null_counts(df, TRAINING_COLUMNS, weight="rows") for s, df in stages.items()
    }
    return _append_fill_stage_counts(
        union_labelled(counts, "stage"), "expanded", final_counts, TRAINING_FILL_STAGES
    )


def count_scoring_nulls_before_fill(
    requests: DataFrame, weather: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Count nulls per meter and column in the merged requests."""
    merged = mask_without_weather(
        with_context(requests, weather, buildings), *ATTRIBUTE_COLUMNS
    )
    return union_labelled(
        {"merged": null_counts(merged, SCORING_COLUMNS, ["meter"])}, "stage"
    )


def scoring_null_report(
    unfilled_counts: DataFrame, final_counts: DataFrame
) -> DataFrame:
    """Append each fill stage's null counts to the output of `count_scoring_nulls_before_fill`.

    `final_counts` holds the `null_counts` of the repaired requests, per meter.
    """
    return _append_fill_stage_counts(
        unfilled_counts, "merged", final_counts, SCORING_FILL_STAGES
    )


def _append_fill_stage_counts(
    unfilled_counts: DataFrame,
    last_stage: str,
    final_counts: DataFrame,
    fills: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Append null counts for each fill stage, derived from the unfilled and final counts.

    Each column is filled at most once, so it has its unfilled count before its fill stage and its
    final count from that stage onward.
    """
    stages = list(fills)
    final_stages_by_column = {
        name: stages[i:] for i, stage in enumerate(stages) for name in fills[stage]
    }
    all_stages = nested_literal(stages, "array<string>")
    column_stages = nested_literal(final_stages_by_column, "map<string,array<string>>")[
        F.col("column_name")
    ]
    final_stages = F.coalesce(column_stages, all_stages)
    unchanged_stages = F.concat(
        F.array("stage"), F.array_except(all_stages, final_stages)
    )
    unfilled_stages = F.when(F.col("stage") == last_stage, unchanged_stages).otherwise(
        F.array("stage")
    )
    return unfilled_counts.withColumn("stage", F.explode(unfilled_stages)).unionByName(
        final_counts.withColumn("stage", F.explode(final_stages))
    )


def filled_label_audit(timeline: Timeline) -> DataFrame:
    """Count observed, forward-filled and remaining null labels per series."""
    df = with_forward_filled_readings(timeline.series_rows(), timeline.order)
    is_filled = "raw_reading is null and meter_reading is not null"
    return summarize(
        df,
        SERIES_KEY,
        row_count="count(*)",
        observed_rows="count(raw_reading)",
        filled_null_rows=f"count_if({is_filled} and placeholder is null)",
        filled_gap_rows=f"count_if({is_filled} and placeholder is not null)",
        unfilled_rows="count_if(meter_reading is null)",
        longest_carry_hours=F.max(
            F.when(F.expr(is_filled), hours_between("source_ts", "ts"))
        ),
    )


def weather_fill_audit(timeline: Timeline) -> DataFrame:
    """Report weather fill counts and fill distances in hours, per meter and measure."""
    # Fill observation timestamps instead of values to track the source of each fill.
    observed_ts = {
        name: F.expr(f"if({name} is null, null, ts)") for name in WEATHER_MEASURES
    }
    with_lineage = timeline.with_attributes().withColumns(observed_ts)
    fill_sources = fill_nulls_in_order(
        with_lineage, timeline.order, both_ways=WEATHER_MEASURES
    )
    fill_distance = F.when(
        F.expr("source_ts != ts"), F.abs(hours_between("source_ts", "ts"))
    )
    return summarize(
        fill_sources.unpivot(
            ["meter", "ts"], list(WEATHER_MEASURES), "measure", "source_ts"
        ),
        ["meter", "measure"],
        own_rows="count_if(source_ts = ts)",
        forward_rows="count_if(source_ts < ts)",
        backward_rows="count_if(source_ts > ts)",
        null_rows="count_if(source_ts is null)",
        mean_carry_hours=F.avg(fill_distance),
        max_carry_hours=F.max(fill_distance),
    )
