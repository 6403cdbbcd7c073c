"""Shingle sets and their b-bit MinHash signatures (Li and Koenig, 2010).

A signature has 100 symbols of 12 bits, packed five per 64-bit chunk. Two sets differ in a symbol
with a probability of just under one minus their Jaccard similarity.
"""

import math
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.hashing import mix64, ngram_hashes, string_hashes
from wattloom.llm.ragged import offsets_of
from wattloom.llm.words import split_at_whitespace

SYMBOL_BITS = 12
CHUNK_SYMBOLS = 5
NUM_CHUNKS = 20
NUM_SYMBOLS = NUM_CHUNKS * CHUNK_SYMBOLS

_SYMBOL_MASKS = [
    ((1 << SYMBOL_BITS) - 1) << (n * SYMBOL_BITS) for n in range(CHUNK_SYMBOLS)
]
_TOP_BITS = sum(1 << (mask.bit_length() - 1) for mask in _SYMBOL_MASKS)
_LOWER_BITS = sum(_SYMBOL_MASKS) - _TOP_BITS
_MULTIPLIERS = mix64(np.arange(NUM_SYMBOLS)).astype(np.uint32) | 1


def shingle_sets(
    texts: pa.StringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than `shingle_words` words yields one shingle; a text with no words yields none.
    """
    words = split_at_whitespace(pc.ascii_lower(texts))
    hashes = string_hashes(words.vocabulary)[words.codes]
    shingles, offsets = ngram_hashes(
        hashes, words.offsets, shingle_words, keep_short=True
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], offsets_of(is_first[:-1])[offsets]


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one signature of `NUM_CHUNKS` integers per set, all zeros for an empty set."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    values = shingles.astype(np.uint32)
    min_hashes = np.stack(
        [np.minimum.reduceat(values * factor, starts) for factor in _MULTIPLIERS], 1
    )
    symbols = (
        mix64(min_hashes).view(np.int64).reshape(-1, NUM_CHUNKS, CHUNK_SYMBOLS)
        & _SYMBOL_MASKS
    )
    chunks = np.zeros((len(offsets) - 1, NUM_CHUNKS), np.int64)
    chunks[non_empty] = symbols.sum(axis=2)
    return chunks


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance (number of differing symbols) for each pair of signatures."""
    diff_bits = left ^ right
    mismatch_flags = ((diff_bits & _LOWER_BITS) + _LOWER_BITS | diff_bits) & _TOP_BITS
    return np.bitwise_count(mismatch_flags).sum(axis=-1)


def distance_limit(similarity: float, miss_rate: float) -> int:
    """Return the smallest distance exceeded with probability at most `miss_rate` at `similarity`."""
    tail_probability = 0.0
    for distance in range(NUM_SYMBOLS, 0, -1):
        coefficient = math.comb(NUM_SYMBOLS, distance)
        tail_probability += (
            coefficient
            * (1 - similarity) ** distance
            * similarity ** (NUM_SYMBOLS - distance)
        )
        if tail_probability > miss_rate:
            return distance
    return 0


def error_masks(max_distance: int) -> list[int]:
    """Return masks such that any two signatures within `max_distance` share a masked chunk.

    By the pigeonhole principle, some chunk has at most `max_distance // NUM_CHUNKS` mismatches.
    There is one mask per combination of that many positions (Norouzi, Punjani and Fleet, 2012).
    """
    return [
        ~sum(masks) for masks in combinations(_SYMBOL_MASKS, max_distance // NUM_CHUNKS)
    ]
