"""Tests that fingerprints depend only on their text and similarity reflects content overlap."""

import math
from base64 import b64encode
from collections import Counter
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from wattloom.llm import fingerprints as digests
from wattloom.llm.fingerprints import WINDOW_BYTES, fingerprints, likeness
from wattloom.llm.hashing import mix64
from wattloom.operators.frames import small_frame


def fingerprint_similarity(left, right):
    return likeness(*fingerprints(pa.array([left, right])))


def test_rolling_entropy_matches_per_window_computation():
    data = (generate_text(1, 30) + "a" * 40 + "é日" * 9).encode()
    windows = [
        data[start : start + WINDOW_BYTES]
        for start in range(len(data) - WINDOW_BYTES + 1)
    ]
    expected = [
        sum(round(64 * n * math.log2(n)) for n in Counter(w).values()) for w in windows
    ]
    assert (
        digests.window_entropy_sums(np.frombuffer(data, np.uint8)).tolist() == expected
    )


def reference_bloom_filters(text):
    """Return (set bits, feature count) for each Bloom filter, computed one window at a time."""
    data = text.encode()
    ranks = digests._RANKS[
        digests.window_entropy_sums(np.frombuffer(data, np.uint8))
    ].tolist()
    ends = range(1, len(ranks) + WINDOW_BYTES)
    spans = (range(max(end - WINDOW_BYTES, 0), min(end, len(ranks))) for end in ends)
    popularity = Counter(min(span, key=ranks.__getitem__) for span in spans)
    feature_offsets = (
        n
        for n in sorted(popularity)
        if popularity[n] >= 8 and ranks[n] != digests._UNUSABLE_RANK
    )

    def hash_to_bits(window):
        words = np.frombuffer(window, "<u8")
        [hash_value] = reduce(
            lambda acc, word: mix64(acc ^ word), words, np.zeros(1, np.uint64)
        )
        return {int(hash_value) >> 11 * n & 2047 for n in range(5)}

    features = dict.fromkeys(data[n : n + WINDOW_BYTES] for n in feature_offsets)
    return [
        (set().union(*map(hash_to_bits, batch)), len(batch))
        for batch in batched(features, 160)
    ]


def test_features_filters_and_similarity_match_reference():
    def estimate_shared_features(bits, count, other_bits, other_count):
        expected_overlap = len(bits) * len(other_bits) / 2048
        excess = len(bits & other_bits) - expected_overlap
        stddev = math.sqrt(
            expected_overlap * (1 - len(bits) / 2048) * (1 - len(other_bits) / 2048)
        )
        overlap = excess / (min(len(bits), len(other_bits)) - expected_overlap)
        return overlap * min(count, other_count) if excess >= max(4 * stddev, 4) else 0

    texts = [
        f"{generate_text(1, 900)} {'=' * 99} {generate_text(2, 500)}",
        f"{generate_text(2, 500)}é{generate_text(3, 700)}" * 2,
    ]
    results = sorted(
        zip(fingerprints(pa.array(texts)), map(reference_bloom_filters, texts))
    )
    for fingerprint, filters in results:
        packed = b"".join(
            sum(1 << n for n in bits).to_bytes(256, "little") for bits, _ in filters
        )
        assert (
            fingerprint == f"{sum(n for _, n in filters)}:{b64encode(packed).decode()}"
        )
    (left, left_filters), (right, right_filters) = results
    num_shared = sum(
        min(a[1], sum(estimate_shared_features(*a, *b) for b in right_filters))
        for a in left_filters
    )
    assert (
        0
        < likeness(right, left)
        == pytest.approx(
            2 * num_shared / sum(n for _, n in left_filters + right_filters)
        )
    )


def test_fingerprints_are_independent_of_batching_and_chunking(monkeypatch):
    texts = [
        generate_text(seed, count)
        for seed, count in enumerate([0, 3, 5, 6, 90, 30_000, 7, 400])
    ]
    expected = fingerprints(pa.array(texts))
    monkeypatch.setattr(digests, "_STRIDE", 1000)
    assert [fingerprints(pa.array([text]))[0] for text in texts] == expected


@pytest.mark.parametrize("count", [100, 2000, 100_000])
def test_similarity_reflects_text_overlap(count):
    first = generate_text(1, count)
    second = generate_text(2, count)
    other = generate_text(3, count)
    assert fingerprint_similarity(first + second, first + other) == pytest.approx(
        0.5, abs=0.12
    )
    assert fingerprint_similarity(first + second, second + first) > 0.85
    assert fingerprint_similarity(first, "a new start " + first) > 0.85
    assert (
        fingerprint_similarity(first, other)
        == fingerprint_similarity(other, first)
        < 0.02
    )


def test_edge_case_texts_match_only_identical_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a" * 500, "b" * 500]
    docs = documents(spark, texts * 2).selectExpr("*", "1 as fingerprint")
    actual = collect_by_id(digests.with_fingerprint(docs), "fingerprint")
    for left_id, text in enumerate(texts):
        for right_id, other in enumerate(texts, len(texts)):
            assert likeness(actual[left_id], actual[right_id]) == (
                (text or "") == (other or "")
            )
    assert digests.with_fingerprint(documents(spark, [])).isEmpty()


def test_precomputed_fingerprint_similarity_matches_text_comparison(spark):
    df = small_frame(
        spark, [(generate_text(1), generate_text(1, 90))], "text string, longer string"
    )
    compared_df = digests.compare_texts(df, "text", ["longer"]).selectExpr(
        "*", "null as absent"
    )
    result = digests.with_similarity(
        compared_df, "fingerprint", "longer_fingerprint"
    ).first()
    assert 0.6 < result.likeness == result.near_longer < 1
    assert (
        digests.with_similarity(compared_df, "fingerprint", "absent").first().likeness
        is None
    )
