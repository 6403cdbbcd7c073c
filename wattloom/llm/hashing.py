"""Vectorized 64-bit hashing of words and n-grams, deterministic across machines."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.batches import get_string_buffers
from wattloom.llm.ragged import list_sums, offsets_of, ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def string_hashes(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash for each string."""
    data, offsets = get_string_buffers(strings)
    return list_sums(mix64(ranges(0, np.diff(offsets)) << 8 | data), offsets)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram of length `size` in each list of hashes, returning hashes and offsets.

    Shorter lists yield no n-grams. With `keep_short`, a non-empty short list yields one n-gram.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1) if keep_short else 0)
    rolling_hashes = hashes.copy()
    for step in range(1, size):
        short_starts = offsets[:-1][(lengths > 0) & (lengths <= step)]
        short_hashes = rolling_hashes[short_starts]
        rolling_hashes *= _MIX_MULTIPLIER_1
        rolling_hashes[:-step] += hashes[step:]
        rolling_hashes[short_starts] = short_hashes
    return mix64(rolling_hashes[ranges(offsets[:-1], counts)]), offsets_of(counts)


def character_hashes(
    words: pa.StringArray, boundary: str = " "
) -> tuple[np.ndarray, np.ndarray]:
    """Return code point hashes and offsets for words padded with `boundary` on both sides."""
    padded = pc.binary_join_element_wise(boundary, words, boundary, "")
    utf32_bytes = get_string_buffers(padded)[0].tobytes().decode().encode("utf-32-le")
    return mix64(np.frombuffer(utf32_bytes, "<u4")), offsets_of(
        pc.utf8_length(padded).to_numpy()
    )
