"""Tests for the text array helpers (against plain Python) and shared column handling."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_rows
from wattloom.llm.batches import rebatch_by_group, with_text_columns
from wattloom.llm.frequencies import count_words
from wattloom.llm.hashing import mix64, ngram_hashes
from wattloom.llm.ragged import half_overlapping_windows, offsets_of
from wattloom.llm.words import lower_case_words, split_at_whitespace

TEXTS = st.lists(
    st.text("aB1 \t\n\x0b.,'Éß\u00a0\u2014日😀\x00", max_size=20), max_size=6
)


def as_lists(words):
    flat = words.vocabulary.take(words.codes).to_pylist()
    return [flat[start:stop] for start, stop in pairwise(words.offsets)]


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    assert as_lists(split_at_whitespace(array)) == [
        regex.findall(r"[^ \t-\r]+", t) for t in texts
    ]
    expected = [regex.findall(r"[\pL\pM\pN]+", text.lower()) for text in texts]
    assert as_lists(lower_case_words(array)) == expected


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=7), max_size=8), st.integers(1, 5))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(lists, size):
    flat = mix64(np.array([value for values in lists for value in values], np.int64))
    hashes, _ = ngram_hashes(
        flat, offsets_of(list(map(len, lists))), size, keep_short=True
    )
    ngrams = [
        tuple(v[n : n + size])
        for v in lists
        if v
        for n in range(max(1, len(v) - size + 1))
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


@given(st.integers(0, 50), st.integers(2, 12))
def test_windows_cover_every_span_of_half_the_window_size(length, size):
    starts, lengths, _ = half_overlapping_windows(np.array([0, length]), size)
    for offset in range(length):
        assert any(
            (starts <= offset) & (min(offset + size // 2, length) <= starts + lengths)
        )


def test_rebatch_merges_groups_across_batches():
    keys = [None], [None, 1], [1, 2]
    rebatched = rebatch_by_group(
        (pa.record_batch({"key": pa.array(k, pa.int64())}) for k in keys), ["key"]
    )
    actual = [
        batch["key"][a:b].to_pylist()
        for batch, offsets in rebatched
        for a, b in pairwise(offsets)
    ]
    assert actual == [[None, None], [1, 1], [2]]


def test_added_columns_overwrite_existing_columns_and_are_computed_once(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "1 SIZE", "2 computed", "3 `a.b`"
    )
    result = with_text_columns(
        docs, ["text"], "size long", lambda t: [[len(x.as_py()) for x in t]]
    )
    assert result.columns == ["doc_id", "text", "computed", "a.b", "size"]
    assert sorted(collect_rows(result, "doc_id", "size")) == [
        (doc_id, len(text or "")) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    plan = result.filter("size > 1")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_count_words_includes_rare_words(spark):
    docs = documents(spark, ["A a a b", "b c, c d", None])
    counts = count_words(docs, F.col("text"), F.lit(None))
    assert dict(collect_rows(counts, "word", "occurrences")) == {
        "a": 3,
        "b": 2,
        "c": 2,
        "d": 1,
    }


def test_invalid_utf8_bytes_act_as_word_separators(spark):
    # The input is intentionally invalid UTF-8.
    docs = spark.sql("select cast(X'61FF62C3' as string) as text")
    assert sorted(
        collect_rows(count_words(docs, F.col("text"), F.lit("")), "word")
    ) == [("a",), ("b",)]
