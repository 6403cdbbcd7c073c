"""Repair conversations so that user and assistant turns alternate, with an audit of every edit.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
Roles are identified by their first character. Blank and duplicate turns are always deleted. The
rest are repaired with the minimum-cost sequence of keep, rerole, delete and insert edits.

Faults are detected with DataFrame functions, so alignment needs two characters per turn and no
text. Long conversations are split into parts across tasks. Each part is aligned for every pair of
grammar states, and the shortest path through the parts is exactly the global alignment.
"""

from collections.abc import Callable
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm import alignment
from wattloom.llm.alignment import (
    DELETE,
    END,
    INSERT,
    REROLE,
    START,
    STATES,
    EditCosts,
    align,
)
from wattloom.llm.batches import with_text_columns
from wattloom.llm.columns import as_text
from wattloom.llm.routes import TRANSITIONS_TYPE, find_shortest_paths
from wattloom.operators.duplicates import flag_duplicates
from wattloom.operators.frames import summarize
from wattloom.operators.joins import lookup
from wattloom.operators.ordering import shuffle_partition_count
from wattloom.sources.workspace import materialize

FAULTS = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
SENTENCE_ENDS = (".", "!", "?")

_WHITE_SPACE = " \t\n\v\f\r"
_SORT_COLUMNS = ("is_numbered", "turn", "role", "text")
_STEPS_TYPE = "array<struct<row int, step int, edit string, new_role string>>"


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    part_turns: int = 32,
    parts_per_task: int = 1024,
) -> DataFrame:
    """Return one row per edit, sequenced by `position` and `step` within each conversation.

    Each row has the conversation ID, `turn`, `role` and `text`; the `edit`, one of K (keep),
    R (rerole), D (delete) or I (insert); its `cost`; and `new_role`, which is null for deletions.
    An inserted turn has empty text and the position of the next turn. The diagnostic columns are:

    - `fault`: the first match among 'blank' (whitespace only), 'duplicate' (same role and text as
      an earlier turn) and 'truncated' (does not end in `.`, `!` or `?`).
    - `gap`: the count of missing turn numbers immediately before this turn.
    - `illegal`: whether the role transition from the previous turn is invalid.

    Turns are sorted by integer turn number (nulls first), then by role and text. Null roles and
    texts are treated as empty, and rows with a null ID form one conversation. Cost ties go to the
    lexicographically first edit sequence. `part_turns` and `parts_per_task` do not affect results.
    """
    if part_turns < 1 or parts_per_task < 2:
        raise ValueError("a part needs a turn, and a task two parts")
    turn_number = F.col(turn).cast("long")
    turns_df = turns.select(
        F.col(conv_id),
        turn_number.isNotNull(),
        turn_number,
        as_text(role),
        as_text(text),
    )
    turns_df = turns_df.toDF("chain", *_SORT_COLUMNS)
    sizes_df = summarize(turns_df, ["chain"], size="count(*)")
    long_convs_df = materialize(
        sizes_df.filter(F.col("size") > part_turns), "long-conversations"
    )

    def with_part(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"position div {part_turns} as part")

    short_convs_df = _group_into_parts(
        with_part(
            _with_turn_order(lookup(turns_df, long_convs_df, ["chain"], "left_anti"))
        )
    )
    parts_df = short_convs_df.withColumns({"before": F.lit(START), "after": F.lit(END)})
    if not long_convs_df.isEmpty():
        ordered_df = _with_turn_order_distributed(
            lookup(turns_df, long_convs_df, ["chain"], "left_semi")
        )
        # Parts are small but CPU-heavy, so fix the partition count to stop Spark coalescing them.
        num_partitions = shuffle_partition_count(turns.sparkSession)
        split_df = _group_into_parts(
            with_part(ordered_df).repartition(num_partitions, "chain", "part")
        )
        is_last = (F.col("part") + 1) * part_turns >= F.col("size")
        split_df = lookup(split_df, long_convs_df, ["chain"]).withColumn(
            "end", F.when(is_last, END)
        )
        parts_df = parts_df.unionByName(
            _with_boundary_states(split_df, costs, parts_per_task).select(
                *parts_df.columns
            )
        )
    return _build_edits(parts_df, costs, part_turns).withColumnRenamed("chain", conv_id)


def get_repaired_turns(edits_df: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Return the repaired turns: conversation ID, a sortable `turn`, `role` and `text`."""
    retained_df = edits_df.filter(F.col("edit") != DELETE)
    sort_key = F.struct("position", "step").alias("turn")
    return retained_df.select(
        conv_id, sort_key, F.col("new_role").alias("role"), "text"
    )


def build_repair_report(edits_df: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Aggregate `gaps`, fault counts, `illegal` transitions and `cost` per conversation."""
    return summarize(
        edits_df,
        [conv_id],
        **{name: F.sum(metric) for name, metric in repair_metric_columns().items()},
    )


def repair_metric_columns() -> dict[str, Column]:
    """Return the per-edit expression for each metric in `build_repair_report`."""
    fault_flags = {fault: F.col("fault").eqNullSafe(fault) for fault in FAULTS}
    metrics = {
        "gaps": F.col("gap"),
        **fault_flags,
        "illegal": F.col("illegal"),
        "cost": F.col("cost"),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def _with_turn_order(df: DataFrame) -> DataFrame:
    """Add `position`, the `previous` turn's number and role, and the `is_repeat` duplicate flag."""
    turn_window = Window.partitionBy("chain").orderBy(*_SORT_COLUMNS)
    indexed_df = df.withColumns(
        {
            "position": F.row_number().over(turn_window).cast("long") - 1,
            "previous": F.lag(F.struct("turn", "role")).over(turn_window),
        }
    )
    first_position = F.min("position").over(Window.partitionBy("chain", "role", "text"))
    return indexed_df.withColumn("is_repeat", first_position < F.col("position"))


def _with_turn_order_distributed(df: DataFrame) -> DataFrame:
    """Add the `_with_turn_order` columns without a window over an entire conversation."""
    # Wrap the ID in a struct so that null is treated as a regular key.
    numbered_df = flag_duplicates(df.withColumn("key", F.struct("chain")), ["key"])
    content_expr = "struct(role, sha2(text, 256)) as content"
    indexed_df = numbered_df.selectExpr(
        *df.columns, "occurrence - 1 as position", content_expr
    )
    indexed_df = materialize(indexed_df, "numbered-turns")
    first_seen_df = summarize(indexed_df, ["chain", "content"], first="min(position)")
    previous_df = indexed_df.selectExpr(
        "chain", "position + 1 as position", "(turn, role) as previous"
    )
    joined_df = lookup(
        lookup(indexed_df, first_seen_df, ["chain", "content"]),
        previous_df,
        ["chain", "position"],
    )
    return joined_df.withColumn("is_repeat", F.col("first") < F.col("position"))


def _group_into_parts(ordered_df: DataFrame) -> DataFrame:
    """Collect each part's `turns` with diagnostics, encoding `roles` and `conditions` as letters."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault_checks = last_char == "", F.col("is_repeat"), ~last_char.isin(*SENTENCE_ENDS)
    role_transition = F.expr("left(previous.role, 1) || left(role, 1)")
    flagged_df = ordered_df.withColumns(
        {
            "fault": F.coalesce(*map(F.when, fault_checks, FAULTS)),
            "gap": F.expr("greatest(try_subtract(turn, previous.turn) - 1, 0)"),
            "illegal": F.coalesce(
                ~role_transition.isin(*VALID_ROLE_TRANSITIONS), F.lit(False)
            ),
        }
    )
    turns_expr = (
        "sort_array(collect_list((position, turn, role, text, fault, gap, illegal)))"
    )
    condition_expr = f"""case when t.fault is null then '{alignment.SOUND}'
        when t.fault = 'truncated' then '{alignment.TRUNCATED}' else '{alignment.UNUSABLE}' end"""
    return summarize(flagged_df, ["chain", "part"], turns=turns_expr).selectExpr(
        "*",
        "array_join(transform(turns, t -> rpad(t.role, 1)), '') as roles",
        f"array_join(transform(turns, t -> {condition_expr}), '') as conditions",
    )


def _with_boundary_states(
    parts_df: DataFrame, costs: EditCosts, parts_per_task: int
) -> DataFrame:
    """Add the states `before` and `after` each part in its conversation's optimal alignment."""

    def compute_transitions(roles: str, conditions: str, end_state: str) -> list[tuple]:
        state_pairs = product(STATES, [end_state] if end_state else STATES)
        alignments = (
            (align(roles, conditions, costs, *pair), pair) for pair in state_pairs
        )
        sorted_by_audit = sorted(
            (best.audit, *pair, best.cost) for best, pair in alignments if best
        )
        return [transition[1:] for transition in sorted_by_audit]

    input_cols = ["roles", "conditions", "end"]
    batch_fn = partial(_map_rows, compute_transitions)
    parts_df = with_text_columns(
        parts_df, input_cols, f"crossings {TRANSITIONS_TYPE}", batch_fn
    )
    parts_df = materialize(parts_df, "conversation-parts")
    paths_df = find_shortest_paths(
        parts_df.select("chain", "part", "crossings"), START, END, parts_per_task
    )
    return lookup(parts_df, paths_df, ["chain", "part"])


def _build_edits(parts_df: DataFrame, costs: EditCosts, part_turns: int) -> DataFrame:
    input_cols = ["roles", "conditions", "before", "after"]
    batch_fn = partial(_map_rows, partial(_compute_edit_steps, costs))
    aligned_df = with_text_columns(
        parts_df, input_cols, f"steps {_STEPS_TYPE}", batch_fn
    )
    step_turn_expr = (
        f"named_struct('s', s, 't', if(s.edit = '{INSERT}', null, turns[s.row]))"
    )
    steps_df = aligned_df.selectExpr(
        "chain", "part", f"inline(transform(steps, s -> {step_turn_expr}))"
    )
    cost_expr = f"""case s.edit when '{DELETE}' then {costs.delete} when '{INSERT}' then {costs.insert}
        else if(s.edit = '{REROLE}', {costs.rerole}, 0)
            + if(t.fault = 'truncated', {costs.truncated}, 0) end"""
    return steps_df.selectExpr(
        "chain",
        f"part * {part_turns} + s.row as position",
        "s.step",
        "s.edit",
        f"bigint({cost_expr}) as cost",
        "t.turn",
        "t.role",
        f"if(s.edit = '{DELETE}', null, nvl(s.new_role, t.role)) as new_role",
        "nvl(t.text, '') as text",
        "t.fault",
        "nvl(t.gap, 0) as gap",
        "nvl(t.illegal, false) as illegal",
    )


def _map_rows(function: Callable, *columns: pa.StringArray) -> list[list]:
    return [list(map(function, *(column.to_pylist() for column in columns)))]


def _compute_edit_steps(
    costs: EditCosts, roles: str, conditions: str, before: str, after: str
) -> list[tuple]:
    """Return each edit with the index of the turn it applies to or precedes, and any new role."""
    _, audit, target_roles = align(roles, conditions, costs, before, after)
    steps = []
    role_codes = iter(target_roles)
    row = 0
    step = 0
    for edit in audit:
        role_code = None if edit == DELETE else next(role_codes)
        new_role = alignment.ROLES[role_code] if edit in (INSERT, REROLE) else None
        steps.append((row, step, edit, new_role))
        row, step = (row, step + 1) if edit == INSERT else (row + 1, 0)
    return steps
