"""Tests that periodic run detection matches a brute-force reference implementation."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words,
)
from wattloom.llm import queries
from wattloom.llm.periodic_runs import (
    RunSettings,
    most_repetitive_run,
    with_periodic_runs,
)
from wattloom.llm.squares import TandemRepeatDetector

# Nested repeats over a small alphabet, so adjacent symbols often extend a run.
NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.builds(lambda a, n, b: a * n + b, inner, st.integers(1, 5), inner),
    max_leaves=5,
)


def reference_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(sequence, min_words=24, min_repeats=3):
    codes = np.unique(np.array(sequence, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(codes) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=0, append=0)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            min_periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()), key=lambda r: r[::2]
    )


def reference_collapsed_text(sequence, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(sequence) if n not in dropped)


def collect_runs(detector):
    return list(map(tuple, detector.runs().tolist()))


def assert_runs_match_reference(result, texts, *limits):
    actual = collect_by_id(result, "n_words", "runs", "collapsed")
    assert actual.keys() == texts.keys()
    for doc_id, (count, runs, collapsed) in actual.items():
        sequence = reference_words(texts[doc_id])
        assert (count, list(map(tuple, runs))) == (
            len(sequence),
            reference_runs(sequence, *limits),
        )
        assert collapsed == reference_collapsed_text(sequence, runs)


@settings(deadline=None, max_examples=150)
@given(NESTED_REPEATS, st.integers(0, 40), st.sampled_from([3, 16, 1000]))
def test_runs_match_reference_after_each_append(sequence, min_words, batch_size):
    detector = TandemRepeatDetector(min_words)
    for end in range(batch_size, len(sequence) + batch_size, batch_size):
        detector.append(sequence[end - batch_size : end])
        assert collect_runs(detector) == reference_runs(sequence[:end], min_words, 2)


def test_tandem_repeat_is_reported_once_on_completion():
    detector = TandemRepeatDetector()
    reports = [detector.append([ord(letter)]).tolist() for letter in "xabcabcabzz"]
    assert {n: repeats for n, repeats in enumerate(reports) if repeats} == {
        6: [[1, 3]],
        10: [[9, 1]],
    }


def test_handles_highly_repetitive_and_hash_adversarial_sequences():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [n.bit_count() % 2 for n in range(8192)]
    for sequence in (fibonacci, thue_morse, [0, 1] * 400 + [0] + [0, 1] * 400):
        detector = TandemRepeatDetector()
        detector.append(sequence)
        assert collect_runs(detector) == reference_runs(sequence, 2, 2)


@pytest.mark.parametrize("limits", [(24, 3), (4, 2.5)])
def test_handles_overlapping_runs_duplicates_and_edge_cases(spark, limits):
    rng = random.Random(1)

    def random_run():
        return rng.choices(["a", "A", "é"], k=rng.randint(1, 9)) * rng.randint(1, 12)

    texts = [
        " \n".join((random_run() + random_run()) * rng.randint(1, 4))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["ha " * 23] * 30,
        "ha " * 24,
        *[generate_text(1, 10)] * 9,
    ]
    docs = documents(spark, texts).selectExpr("*", "1 as runs", "2 as computed")
    result = with_periodic_runs(docs.union(docs), RunSettings(*limits))
    assert result.filter("computed = 2").count() == 2 * len(texts)
    assert_runs_match_reference(result, dict(enumerate(texts)), *limits)


def test_handles_very_long_texts_and_periods(spark):
    page = words(1, 70_001)
    texts = ["a " * 300_000 + "b " + "a " * 300_000, " ".join(["x", *page * 3, "y"])]
    actual = collect_by_id(
        with_periodic_runs(documents(spark, texts)), "runs", "collapsed"
    )
    assert actual[0] == ([(0, 300_000, 1), (300_001, 300_000, 1)], "a b a")
    assert actual[1] == ([(1, 210_003, 70_001)], " ".join(["x", *page, "y"]))


def test_most_repetitive_run_returns_first_on_tie(spark):
    texts = ["p q r " * 9 + "a b " * 30 + "c " * 30, None]
    result = with_periodic_runs(documents(spark, texts))
    top_runs = collect_by_id(
        result.withColumn("top", most_repetitive_run(F.col("runs"))), "top"
    )
    assert top_runs == {0: (27, 60, 2), 1: None}


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert with_periodic_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        RunSettings(min_repeats=1.5)


def test_matches_reference_on_sample_documents(spark, sample_folder):
    texts = collect_by_id(queries.read_table(spark, sample_folder, "documents"), "text")
    assert_runs_match_reference(queries.collapsed_texts(spark, sample_folder), texts)
