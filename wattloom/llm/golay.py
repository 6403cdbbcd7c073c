"""Fuzzy keys for 64-bit fingerprints: any two within Hamming distance 4 share at least one key.

The (23, 12) Golay code is perfect: every 23-bit segment is within distance 3 of exactly one
codeword. Decoding a segment and each of its single-bit flips gives one or six nearby codewords.
Two segments within distance 2 share such a variant, and therefore a codeword (Berkovich and
El-Qawasmeh, 2000).

A fingerprint has three segments. By the pigeonhole principle, four bit errors leave either two
segments with at most one error each, or one with none and the others with two each. This gives two
key types: nearby codeword indices of two segments, and one exact segment with a codeword index of
the next. Each fingerprint gets about 43 keys and collides with one in 9,000 random fingerprints.

Fine keys scale to billions of fingerprints. There are four times as many, but they are far more
selective: either all segments have at most two errors, or one has none and another at most one.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
LENGTH, INDEX_BITS, CHECK_BITS = 23, 12, 11

# Bit offset and width of each segment. Segments are zero-padded to the code length.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_NEIGHBOURS = ((0, 1), (1, 2), (2, 0))


def nearby_codeword_indices(segments: np.ndarray) -> np.ndarray:
    """Return each segment's nearest codeword index, then five nearby indices (all -1 if none)."""
    corrections = _build_syndrome_table()[_syndromes(segments)]
    return np.where(
        corrections < 0, -1, (segments[:, None] ^ corrections) >> CHECK_BITS
    )


def fuzzy_keys(
    fingerprints: np.ndarray, fine: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and fuzzy keys for signed 64-bit fingerprints."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    exact = [s[:, None] for s in segments]
    within_two = list(map(nearby_codeword_indices, segments))
    # Segments at distance 1 each list the other's nearest codeword, so the smaller index suffices.
    within_one = [
        np.where(indices <= indices[:, :1], indices, -1) for indices in within_two
    ]
    key_types = [(exact[i], within_two[j]) for i, j in _NEIGHBOURS]
    if fine:
        key_types += [(exact[j], within_one[i]) for i, j in _NEIGHBOURS]
        key_types.append(within_two)
    else:
        key_types += [(within_one[i], within_one[j]) for i, j in _NEIGHBOURS]

    key_batches = []
    for type_id, components in enumerate(key_types):
        row_indices = np.arange(len(fingerprints))
        keys = np.zeros(len(fingerprints), np.int64)
        for values in components:
            rows, columns = np.nonzero(values[row_indices] >= 0)
            row_indices = row_indices[rows]
            keys = keys[rows] << INDEX_BITS | values[row_indices, columns]
        key_batches.append([row_indices, keys * len(key_types) + type_id])
    return tuple(np.concatenate(key_batches, axis=1))


def _syndromes(segments: np.ndarray | int) -> np.ndarray | int:
    """Compute each segment's remainder modulo the generator polynomial (0 for codewords)."""
    for shift in reversed(range(INDEX_BITS)):
        segments = segments ^ (segments >> CHECK_BITS + shift & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return segments


@cache
def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to the error patterns between a segment and its nearby codewords."""
    bit_masks = [1 << position for position in range(LENGTH)]
    error_patterns = np.array(
        [sum(masks) for weight in range(4) for masks in combinations(bit_masks, weight)]
    )
    corrections = error_patterns[np.argsort(_syndromes(error_patterns))]
    neighbour_corrections = (
        corrections[_syndromes(corrections[:, None] ^ bit_masks)] ^ bit_masks
    )
    table = np.full((len(corrections), 6), -1)
    for row, nearest, neighbours in zip(table, corrections, neighbour_corrections):
        distinct = [nearest, *sorted(set(neighbours) - {nearest})]
        row[: len(distinct)] = distinct
    return table
