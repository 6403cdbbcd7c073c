"""Bin packing within a partition, and lower bounds on the number of bins required."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

_ROUNDING_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items longest first into the fullest bin that fits them.

    Items of equal length are processed in input order.
    """
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    n_bins = 0
    assignments = []
    for length in lengths[order].tolist():
        # Bit r of `free_space_mask` is set while some bin has a remaining capacity of exactly r.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        assignments.append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function rescales items so that any set that fitted into a bin still fits. The
    total rescaled size, rounded up to whole bins, is then a lower bound. The tightest is returned.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    rescaled = _dual_feasible_sizes(sizes, capacity)
    return max(
        -(-int(new_sizes @ counts) // new_capacity)
        for new_sizes, new_capacity in rescaled
    )


def _dual_feasible_sizes(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    yield sizes, capacity

    # Fekete and Schepers: round down to steps of 1 / (k + 1), and count each step as 1 / k.
    for k in range(1, _ROUNDING_STEPS + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        yield np.where(remainder == 0, sizes * k, steps * capacity), capacity * k

    for min_size in sizes[(sizes > 0) & (2 * sizes <= capacity)].tolist():
        # Martello and Toth: ignore items below `min_size`; any leaving less free count as a bin.
        yield np.where(
            sizes > capacity - min_size, capacity, sizes * (sizes >= min_size)
        ), capacity

        # Carlier, Clautiaux and Moukrim: count how many items of `min_size` each item displaces.
        slots = capacity // min_size
        free_slots = (capacity - sizes) // min_size
        displaced = np.where(
            2 * sizes > capacity, slots - free_slots, sizes // min_size
        )
        yield np.where(2 * sizes == capacity, slots, 2 * displaced), 2 * slots
