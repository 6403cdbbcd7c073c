"""Similarity digests built from statistically improbable features, based on Roussev (2010).

Each byte window is ranked by the rarity of its entropy. A window is selected as a feature if it is
the rarest in enough of the surrounding sliding ranges. Selection depends only on nearby bytes, so
it is robust to edits elsewhere. Features are inserted in text order into a sequence of small Bloom
filters, and digests are compared by how many bits their filters share beyond chance.

A digest depends only on its own text, so digests are comparable across corpora.
"""

from base64 import b64decode, b64encode
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from wattloom.llm.batches import get_string_buffers, with_text_columns
from wattloom.llm.hashing import mix64
from wattloom.llm.ragged import offsets_of, ranges

WINDOW_BYTES = 32
MIN_POPULARITY = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Typical entropy of a prose window and minimum entropy of an informative one, in bits per byte.
TYPICAL_ENTROPY = 3.6
MIN_ENTROPY = 1.0

# Shared bits count only if they exceed chance by this many standard deviations.
SIGNIFICANCE = 4.0

_STRIDE = 1 << 16
_POSITION_BITS = 17
_UNUSABLE_RANK = (1 << 14) - 1
_FILTER_PAIR_BATCH_SIZE = 1 << 16

# Window entropy is derived from the sum of c * log2(c) over byte counts c, stored in fixed point.
_FIXED_POINT_SCALE = 64
_COUNTS = np.arange(WINDOW_BYTES + 1)
_COUNT_TERMS = np.rint(
    _FIXED_POINT_SCALE * _COUNTS * np.log2(np.maximum(_COUNTS, 1))
).astype(np.int32)
_ENTROPIES = np.log2(WINDOW_BYTES) - np.arange(_COUNT_TERMS[-1] + 1) / (
    _FIXED_POINT_SCALE * WINDOW_BYTES
)
_RANKS = np.argsort(np.argsort(-np.abs(_ENTROPIES - TYPICAL_ENTROPY), kind="stable"))
_RANKS = np.where(_ENTROPIES < MIN_ENTROPY, _UNUSABLE_RANK, _RANKS).astype(np.int32)


def with_fingerprint(docs_df: DataFrame, text: str = "text") -> DataFrame:
    """Add a `fingerprint` column in the format `<feature count>:<Base64 Bloom filters>`.

    Identical texts get identical fingerprints. A text that is null, shorter than a window or too
    uniform to yield features is hashed as a single feature, so it matches only exact duplicates.
    """
    return with_text_columns(
        docs_df, [text], "fingerprint string", lambda texts: [fingerprints(texts)]
    )


def with_similarity(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Add `likeness`, the similarity of two fingerprint columns, or null if either is null."""

    def compare(*columns: pa.StringArray) -> list[list]:
        rows = zip(*(column.to_pylist() for column in columns))
        return [[likeness(a, b) if a and b else None for a, b in rows]]

    return with_text_columns(pairs, [left, right], "likeness double", compare)


def compare_texts(rows: DataFrame, text: str, other_cols: Sequence[str]) -> DataFrame:
    """Fingerprint several text columns in one pass and compare `text` with each of the others.

    Adds `fingerprint`, plus `NAME_fingerprint` and `near_NAME` for each NAME in `other_cols`.
    """

    def compare(*columns: pa.StringArray) -> list[list]:
        reference, *others = map(fingerprints, columns)
        return [
            reference,
            *others,
            *(list(map(likeness, reference, other)) for other in others),
        ]

    output_fields = [
        "fingerprint string",
        *(f"`{name}_fingerprint` string" for name in other_cols),
    ]
    output_fields += [f"`near_{name}` double" for name in other_cols]
    return with_text_columns(
        rows, [text, *other_cols], ", ".join(output_fields), compare
    )


def fingerprints(texts: pa.StringArray) -> list[str]:
    """Compute the fingerprint of each text."""
    text_indices, features = _extract_features(*get_string_buffers(texts))
    feature_counts = np.bincount(text_indices, minlength=len(texts))
    filter_offsets = offsets_of(-(-feature_counts // FEATURES_PER_FILTER))
    bit_offsets = (
        filter_offsets[text_indices] + ranges(0, feature_counts) // FEATURES_PER_FILTER
    ) * FILTER_BITS
    filters = np.zeros((filter_offsets[-1], FILTER_BITS // 8), np.uint8)
    for _ in range(BITS_PER_FEATURE):
        bits = bit_offsets + (features % FILTER_BITS).astype(np.int64)
        np.bitwise_or.at(filters.ravel(), bits >> 3, (1 << (bits & 7)).astype(np.uint8))
        features = features // FILTER_BITS
    return [
        f"{count}:{b64encode(filters[start:end]).decode()}"
        for count, (start, end) in zip(
            feature_counts.tolist(), pairwise(filter_offsets.tolist())
        )
    ]


def likeness(left: str, right: str) -> float:
    """Estimate the fraction of features shared by two fingerprints, from 0 to 1."""
    if left == right:
        return 1.0
    filters, bit_counts, feature_counts = _parse_fingerprint(min(left, right))
    other_filters, other_bit_counts, other_feature_counts = _parse_fingerprint(
        max(left, right)
    )
    shared_count = 0.0
    batch_size = max(1, _FILTER_PAIR_BATCH_SIZE // len(other_filters))
    for start in range(0, len(filters), batch_size):
        batch = slice(start, start + batch_size), None
        shared_bits = np.bitwise_count(filters[batch] & other_filters).sum(axis=2)
        expected_bits = bit_counts[batch] * other_bit_counts / FILTER_BITS
        variance = (
            expected_bits
            * (1 - bit_counts[batch] / FILTER_BITS)
            * (1 - other_bit_counts / FILTER_BITS)
        )
        excess = shared_bits - expected_bits
        is_significant = excess >= np.maximum(
            SIGNIFICANCE * np.sqrt(variance), BITS_PER_FEATURE - 1
        )
        if is_significant.any():
            overlap = (
                is_significant
                * excess
                / (np.minimum(bit_counts[batch], other_bit_counts) - expected_bits)
            )
            match_counts = (
                overlap * np.minimum(feature_counts[batch], other_feature_counts)
            ).sum(axis=1)
            shared_count += np.minimum(match_counts, feature_counts[batch[0]]).sum()
    total = feature_counts.sum()
    other_total = other_feature_counts.sum()
    return float(2 * min(shared_count, total, other_total) / (total + other_total))


def _parse_fingerprint(fingerprint: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a fingerprint into its Bloom filters and their set-bit and feature counts."""
    count, encoded = fingerprint.split(":")
    filters = np.frombuffer(b64decode(encoded), np.uint64).reshape(
        -1, FILTER_BITS // 64
    )
    feature_counts = np.minimum(
        np.arange(int(count), 0, -FEATURES_PER_FILTER), FEATURES_PER_FILTER
    )
    return (
        filters,
        np.bitwise_count(filters).sum(axis=1, dtype=np.float64),
        feature_counts,
    )


def _extract_features(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each feature, in order and deduplicated per text."""
    # Mask out windows that cross a text boundary, which also keeps the texts independent.
    in_bounds = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), WINDOW_BYTES - 1)
    in_bounds[ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    padded, in_bounds = (
        np.pad(array, (WINDOW_BYTES, 2 * WINDOW_BYTES)) for array in (data, in_bounds)
    )
    positions = [np.zeros(0, np.int64)]
    for start in range(0, len(data), _STRIDE):
        chunk = slice(start, start + _STRIDE + 3 * WINDOW_BYTES)
        selected = (
            _select_popular_windows(padded[chunk], in_bounds[chunk]) - WINDOW_BYTES
        )
        positions.append(start + selected[(selected >= 0) & (selected < _STRIDE)])
    positions = np.concatenate(positions)

    hashes = np.zeros(len(positions), np.uint64)
    for word in (
        sliding_window_view(padded[WINDOW_BYTES:], WINDOW_BYTES)[positions]
        .view("<u8")
        .T
    ):
        hashes = mix64(hashes ^ word)
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    unique_indices = np.sort(
        np.unique(hashes ^ mix64(text_indices), return_index=True)[1]
    )
    text_indices = text_indices[unique_indices]
    hashes = hashes[unique_indices]

    featureless = np.flatnonzero(
        np.bincount(text_indices, minlength=len(offsets) - 1) == 0
    )
    fallback_hashes = [
        xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]]) for i in featureless
    ]
    insert_at = np.searchsorted(text_indices, featureless)
    return np.insert(text_indices, insert_at, featureless), np.insert(
        hashes, insert_at, np.array(fallback_hashes, np.uint64)
    )


def _select_popular_windows(data: np.ndarray, in_bounds: np.ndarray) -> np.ndarray:
    """Return the positions of windows that are rarest in at least `MIN_POPULARITY` sliding ranges.

    Each range spans `WINDOW_BYTES` positions. Ties go to the leftmost window.
    """
    ranks = _RANKS.take(window_entropy_sums(data))
    ranks[~in_bounds[: len(ranks)]] = _UNUSABLE_RANK
    rolling_min = ranks << _POSITION_BITS | np.arange(len(ranks), dtype=np.int32)
    for exponent in range(WINDOW_BYTES.bit_length() - 1):
        rolling_min = np.minimum(
            rolling_min[: -(1 << exponent)], rolling_min[1 << exponent :]
        )
    is_popular = rolling_min[: 1 - MIN_POPULARITY] == rolling_min[MIN_POPULARITY - 1 :]
    is_popular[1:] &= ~is_popular[:-1]
    popular = rolling_min[np.flatnonzero(is_popular)].astype(np.int64)
    return popular[popular >> _POSITION_BITS != _UNUSABLE_RANK] & (
        (1 << _POSITION_BITS) - 1
    )


def window_entropy_sums(data: np.ndarray) -> np.ndarray:
    """Compute the sum of c * log2(c) over each window's byte counts c, in units of 1/64.

    Sums are incremental: sliding by one byte changes only the outgoing and incoming byte counts.
    """
    matches_ahead, matches_behind = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_ahead[:-distance] += is_equal
        matches_behind[distance:] += is_equal
    increments = np.diff(_COUNT_TERMS)
    deltas = increments.take(matches_behind[WINDOW_BYTES - 1 :])
    deltas[1:] -= increments.take(matches_ahead[:-WINDOW_BYTES])
    deltas[0] = _COUNT_TERMS[np.bincount(data[:WINDOW_BYTES])].sum()
    return deltas.cumsum()
