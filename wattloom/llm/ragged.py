"""Helpers for ragged arrays, stored as a flat NumPy array of values plus list offsets."""

from collections.abc import Iterator

import numpy as np


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length) into one array."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def select_lists(
    offsets: np.ndarray, selection: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat element indices of the selected lists and their offsets into that array."""
    starts = offsets[selection]
    lengths = offsets[1:][selection] - starts
    return ranges(starts, lengths), offsets_of(lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(offsets[1:] > offsets[:-1])
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def half_overlapping_windows(
    offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cover each list with sliding windows of `size` elements, or one window if it is shorter.

    Any span of `size // 2` elements is fully contained in a window. Returns the window starts,
    the window lengths and the number of windows per list.
    """
    stride, lengths = size // 2, np.diff(offsets)
    last_start = np.maximum(lengths - size, 0)
    counts = -(-last_start // stride) + 1
    parents = parent_indices(counts)
    starts = offsets[parents] + np.minimum(
        ranges(0, counts) * stride, last_start[parents]
    )
    return starts, np.minimum(lengths, size)[parents], counts


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; oversized items get a slice each."""
    offsets, start = offsets_of(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than `np.unique` on integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted `keys`, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(targets), -1)
    positions = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[positions] == targets, positions, -1)
