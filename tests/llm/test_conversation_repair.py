"""Tests that conversation repair finds the minimum-cost edit script regardless of partitioning."""

import random
import re
from functools import cache
from itertools import pairwise, product

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id
from tests.support import LARGE_DATA_CONF, collect_rows, settings
from wattloom.llm.alignment import SOUND, TRUNCATED, UNUSABLE, EditCosts, align
from wattloom.llm.chat import format_conversations
from wattloom.llm.conversation_repair import (
    FAULTS,
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from wattloom.operators.frames import small_frame

# All conversations in this file are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CHEAP_INSERTS = EditCosts(rerole=2, delete=3, insert=1, truncated=1)
ROLE_NAMES = {"u": "user", "a": "assistant"}


def enumerate_edit_scripts(roles, conditions, costs):
    """Yield (cost, edits, resulting roles) for every script with up to two consecutive inserts."""
    inserts = [
        (len(new) * costs.insert, "I" * len(new), new) for new in ("", "u", "a", "ua")
    ]
    choices = [inserts]
    for role, condition in zip(roles, conditions):
        penalty = costs.truncated * (condition == TRUNCATED)
        keep_options = [
            (penalty, "K", role),
            *((penalty + costs.rerole, "R", new) for new in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *keep_options * (condition != UNUSABLE)],
            inserts,
        ]
    for script in product(*choices):
        step_costs, edits, role_codes = zip(*script)
        yield sum(step_costs), "".join(edits), "".join(role_codes)


def reference_repair(rows, costs=EditCosts()):
    """Return the report metrics, edit script and repaired turns for (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}

    def detect_fault(n):
        last_char = turns[n][1].rstrip(" \t\n\v\f\r")[-1:]
        fault_flags = not last_char, turns[n] in turns[:n], last_char not in ".!?"
        return next(
            (name for name, flagged in zip(FAULTS, fault_flags) if flagged), None
        )

    faults = list(map(detect_fault, range(len(turns))))

    @cache
    def find_best_repair(n, prev_role, num_inserts):
        next_role = "a" if prev_role == "u" else "u"
        candidates = [(0, "", ())] if n == len(turns) and prev_role in ("", "a") else []

        def add_candidate(step_cost, edit, new_turns, *state):
            cost, script, rest = find_best_repair(*state)
            candidates.append((step_cost + cost, edit + script, (*new_turns, *rest)))

        if num_inserts < 2:
            add_candidate(
                costs.insert,
                "I",
                [(ROLE_NAMES[next_role], "")],
                n,
                next_role,
                num_inserts + 1,
            )
        if n < len(turns):
            (role, text), penalty = turns[n], costs.truncated * (
                faults[n] == "truncated"
            )
            add_candidate(costs.delete, "D", [], n + 1, prev_role, 0)
            if faults[n] in (None, "truncated"):
                add_candidate(
                    penalty + costs.rerole,
                    "R",
                    [(ROLE_NAMES[next_role], text)],
                    n + 1,
                    next_role,
                    0,
                )
                if role[:1] == next_role or (role[:1], prev_role) == ("s", ""):
                    add_candidate(penalty, "K", [(role, text)], n + 1, role[0], 0)
        return min(candidates, default=(float("inf"), "", ()))

    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)
    )
    cost, script, repaired = find_best_repair(0, "", 0)
    return (gaps, *map(faults.count, FAULTS), illegal, cost), script, list(repaired)


def assert_repair_matches_reference(spark, rows, costs=EditCosts(), **sizes):
    turns_df = small_frame(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 as chain", "2 as position"
    )
    edits_df = repair_conversations(turns_df, costs, **sizes)
    edits = sorted(edits_df.collect(), key=lambda edit: (edit.position, edit.step))
    materialized_df = small_frame(spark, edits, edits_df.schema)
    report = collect_by_id(
        build_repair_report(materialized_df), "gaps", *FAULTS, "illegal", "cost"
    )
    assert report.keys() == {row[0] for row in rows}
    for conv_id, metrics in report.items():
        conv_edits = [edit for edit in edits if edit.conv_id == conv_id]
        script = "".join(edit.edit for edit in conv_edits)
        repaired = [
            (edit.new_role, edit.text) for edit in conv_edits if edit.edit != "D"
        ]
        expected = reference_repair(
            [row[1:] for row in rows if row[0] == conv_id], costs
        )
        assert (metrics, script, repaired) == expected


@hypothesis_settings(deadline=None, max_examples=100)
@example([("x", SOUND), ("u", SOUND), ("a", SOUND)], EditCosts())
@given(
    st.lists(
        st.tuples(*map(st.sampled_from, ["suax", SOUND + TRUNCATED + UNUSABLE])),
        max_size=3,
    ),
    st.builds(EditCosts, *[st.integers(1, 5)] * 3, st.integers(0, 5)),
)
def test_banded_alignment_matches_brute_force(turns, costs):
    roles, conditions = ("".join(turn[field] for turn in turns) for field in (0, 1))
    scripts = enumerate_edit_scripts(roles, conditions, costs)
    valid_scripts = (
        script for script in scripts if re.fullmatch("(s?(ua)+)?", script[2])
    )
    assert align(roles, conditions, costs) == min(valid_scripts)


@pytest.mark.parametrize(
    ("costs", "sizes"),
    [
        (EditCosts(), {"part_turns": 100}),
        (EditCosts(), {"part_turns": 5}),
        (CHEAP_INSERTS, {"part_turns": 2, "parts_per_task": 4}),
    ],
    ids=["whole", "in parts", "in three levels"],
)
def test_repair_matches_reference_regardless_of_partitioning(spark, costs, sizes):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "admin",
        "User",
        "",
        None,
    ]

    def make_turn(conv_id, index):
        text = f"{rng.randrange(40)}{rng.choice([*'...!?', '. \n', ',', '.\u00a0'])}"
        turn_numbers = [2 * index] * 8 + [None, 0]
        texts = [text] * 12 + [None, " \x0b"]
        return conv_id, rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts)

    lengths = {None: 60, **{conv_id: rng.randint(1, 14) for conv_id in range(120)}}
    rows = [
        make_turn(conv_id, index)
        for conv_id in lengths
        for index in range(lengths[conv_id])
    ]
    rows += rng.sample(rows, 40)
    with settings(spark, LARGE_DATA_CONF if "parts_per_task" in sizes else {}):
        assert_repair_matches_reference(
            spark, rng.sample(rows, len(rows)), costs, **sizes
        )


def test_repair_produces_audit_trail_and_formattable_turns(spark):
    long_text = "é " * 1_000_000 + "?"
    conversation = [
        ("system", "Be brief."),
        *[("user", long_text)] * 2,
        ("user", "No."),
        ("user", "Wh"),
    ]
    turns_df = small_frame(
        spark, [(1, n * n, *turn) for n, turn in enumerate(conversation)], TURNS_SCHEMA
    )
    edits_df = repair_conversations(turns_df)
    assert collect_rows(
        edits_df.orderBy("position"), "edit", "cost", "fault", "gap", "illegal"
    ) == [
        ("K", 0, None, 0, False),
        ("K", 0, None, 0, False),
        ("D", 2, "duplicate", 2, True),
        ("R", 1, None, 4, True),
        ("D", 2, "truncated", 6, True),
    ]
    result = format_conversations(get_repaired_turns(edits_df)).first()
    assert result.n_turns == 3 and result.formatted.endswith(
        "assistant\nNo.<|im_end|>\n"
    )


def test_edits_only_invalid_turns_in_large_conversation(spark):
    role_expr = "if(id % 2 = 0 or id % 1000 = 1, 'user', 'assistant') as role"
    turns_df = spark.range(30_000).selectExpr(
        "7L as conv_id", "id as turn", role_expr, "id || '.' as text"
    )
    changes_df = repair_conversations(turns_df, parts_per_task=100).filter(
        "edit != 'K'"
    )
    assert dict(collect_rows(changes_df, "position", "edit")) == dict.fromkeys(
        range(1, 30_000, 1000), "R"
    )


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    assert repair_conversations(small_frame(spark, [], TURNS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        EditCosts(insert=0)
