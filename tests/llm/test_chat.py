"""Tests that chat formatting round-trips and the loss mask covers only assistant text."""

import random

from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, collect_rows, settings
from wattloom.llm.chat import (
    TURN_END,
    TURN_START,
    format_conversations,
    extract_loss_texts,
    parse_turns,
    unescape,
)
from wattloom.operators.frames import small_frame

# All conversations in this file are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def format_and_parse(spark, rows, **options):
    """Format and parse `rows`, returning the turns and loss-span texts of each conversation."""
    turns_df = small_frame(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 as part", "2 as formatted"
    )
    text = F.col("formatted")
    span_texts = F.transform(
        "loss_spans", lambda span: text.substr(span.start + 1, span.end - span.start)
    )
    columns = {"turns": parse_turns(text), "loss": F.transform(span_texts, unescape)}
    columns["loss_by_bytes"] = extract_loss_texts(text, F.col("loss_bytes"))
    parts_df = format_conversations(turns_df, **options).withColumns(columns)
    conversations = {}
    for part in parts_df.orderBy("part").collect():
        assert (
            part.formatted.count(TURN_START)
            == part.formatted.count(TURN_END)
            == part.n_turns
        )
        assert part.n_turns <= options.get("max_turns", part.n_turns)
        assert part.loss_by_bytes == part.loss
        parsed_turns, loss_texts = conversations.setdefault(part.conv_id, ([], []))
        parsed_turns += map(tuple, part.turns)
        loss_texts += part.loss
    return conversations


def test_applies_chat_template(spark):
    rows = [(1, 1, "assistant", "é<|"), (1, 0, "user", "日?")]
    result = format_conversations(small_frame(spark, rows, TURNS_SCHEMA)).first()
    expected = (
        "<|im_start|>user\n日?<|im_end|>\n<|im_start|>assistant\né<\\|<|im_end|>\n"
    )
    assert result.formatted == expected
    assert [expected[start:end] for start, end in result.loss_spans] == ["é<\\|"]


def test_special_tokens_and_escapes_round_trip_in_texts_and_roles(spark):
    rng = random.Random(1)
    fragments = [TURN_START, TURN_END, *"<<\\\\|n\n >é\U0001f600", "assistant"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    conversations = {
        conv_id: [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(6)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    assert format_and_parse(spark, rng.sample(rows, len(rows))) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é<|" * 1_000_000
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [
        (None, 0, None, None),
        (None, 1, "assistant", None),
        (2, 0, "assistant", long_text),
    ]
    assert format_and_parse(spark, rows) == {
        1: ([("user", text) for text in ("a", "a", "b", "last")], []),
        None: ([("", ""), ("assistant", "")], [""]),
        2: ([("assistant", long_text)], [long_text]),
    }
    assert format_and_parse(spark, []) == {}


def test_splits_only_conversations_exceeding_max_turns(spark):
    turn_numbers = [*range(-20, 50), *[50] * 30, *range(51, 100)]
    oversized = [
        (None, turn, "assistant", f"{position:03}")
        for position, turn in enumerate(turn_numbers)
    ]
    oversized += [(None, None, "assistant", "again")] * 20
    sparse = [(2, 10**power, "user", "x") for power in range(8)]
    with settings(spark, LARGE_DATA_CONF):
        assert format_and_parse(spark, oversized + sparse, max_turns=8)[None][1] == [
            row[3] for row in oversized
        ]
    unsplit_df = format_conversations(
        small_frame(spark, sparse, TURNS_SCHEMA), max_turns=8
    )
    assert collect_rows(unsplit_df, "part", "n_turns") == [(0, 8)]


def test_parts_split_by_max_bytes_concatenate_to_unsplit_output(spark):
    columns = (
        "1 as conv_id",
        "id as turn",
        "'assistant' as role",
        "repeat('é', id % 50) as text",
    )
    turns_df = spark.range(20_000).selectExpr(*columns)
    [unsplit] = format_conversations(turns_df).collect()
    parts = sorted(
        collect_rows(
            format_conversations(turns_df, max_bytes=100_000), "part", "formatted"
        )
    )
    assert (
        unsplit.n_turns == 20_000
        and "".join(text for _, text in parts) == unsplit.formatted
    )
    assert max(len(text.encode()) for _, text in parts) < 100_200
