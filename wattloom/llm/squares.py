"""Online detection of tandem repeats (squares): word sequences that occur twice in a row.

Every completed block of 2^k words acts as a search pattern (a "catcher" in Kosolobov, 2014). While
the text ends two to four block lengths later, the block is compared with each new suffix. A square
of any period contains a block of the size assigned to that period, so no square is missed, and each
word is checked against only two blocks per size.

A match opens a candidate run, which extends while each new word equals the word one period earlier.
A candidate becomes a square once it spans two periods. Each further matching word completes another
square, and these overlapping squares merge into one run.
"""

from collections.abc import Iterator

import numpy as np

# Bases and prime moduli of the two polynomial hashes used to compare word spans.
_HASH_BASES = (911_382_323, 972_663_749)
_HASH_PRIMES = np.array([2_147_483_647, 2_147_483_629])


class TandemRepeatDetector:
    """Detects periodic runs of at least `min_length` words in a stream of word ids below 2^30.

    Appending words one at a time or in batches produces the same runs. Batching only vectorizes
    the comparisons across the appended words.
    """

    def __init__(self, min_length: int = 2):
        self._min_length, self._size = min_length, 0
        self._words = np.zeros(1, np.int32)
        self._prefixes = np.zeros((1, 2), np.int32)
        self._powers = np.ones((1, 2), np.int32)
        # Candidate runs are rows of (start, end, period). Open candidates extend to the last word.
        self._open = np.zeros((0, 3), np.int64)
        self._closed = []

    def append(self, words: np.ndarray) -> np.ndarray:
        """Append words and return the (start, period) of each candidate that becomes a square."""
        prev_size = self._size
        self._store(words)
        candidates = np.concatenate([self._open, *self._catches(prev_size)])
        starts, ends, periods = candidates.T
        ends += self._agreement(
            ends - periods, periods, self._size - ends, forward=True
        )

        complete_at = starts + np.maximum(2 * periods, self._min_length)
        self._open = candidates[ends == self._size]
        self._closed.append(candidates[(ends < self._size) & (complete_at <= ends)])
        return candidates[(prev_size < complete_at) & (complete_at <= ends)][:, ::2]

    def runs(self) -> np.ndarray:
        """Return (start, length, smallest period) for all runs so far, sorted by start and period."""
        starts, ends, periods = np.concatenate([self._open, *self._closed]).T
        runs = np.column_stack([starts, ends - starts, periods])
        runs = runs[runs[:, 1] >= np.maximum(2 * periods, self._min_length)]
        # Deduplicate: a run is also detected at multiples of its period, always with the same span.
        runs = runs[np.lexsort(runs.T[::-1])]
        return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]

    def _catches(self, prev_size: int) -> Iterator[np.ndarray]:
        """Yield the candidate runs opened by the words from index `prev_size` onward."""
        # In a run, at least half of the words equal the word one period later.
        min_block_size = block_size = (
            1 << max(self._min_length // 4, 1).bit_length() - 1
        )
        while block_size < self._size:
            for lag in range(0 if block_size == min_block_size else 2, 4):
                ends = np.arange(
                    max(prev_size + 1, (lag + 1) * block_size), self._size + 1
                )
                block_ends = (ends & -block_size) - lag * block_size
                periods = ends - block_ends
                may_match = (self._words[ends - 1] == self._words[block_ends - 1]) & (
                    periods > 0
                )
                yield self._opened(
                    block_ends[may_match] - block_size, block_size, periods[may_match]
                )
            block_size *= 2

    def _opened(
        self, block_starts: np.ndarray, size: int, periods: np.ndarray
    ) -> np.ndarray:
        is_match = self._recurs(block_starts, size, periods)
        block_starts = block_starts[is_match]
        periods = periods[is_match]
        # If the previous block also repeats, it has already opened this candidate.
        is_first = (block_starts == 0) | ~self._recurs(
            np.maximum(block_starts - size, 0), size, periods
        )
        block_starts = block_starts[is_first]
        periods = periods[is_first]
        starts = block_starts - self._agreement(
            block_starts, periods, np.minimum(block_starts, size), forward=False
        )
        return np.column_stack([starts, block_starts + size + periods, periods])

    def _agreement(
        self,
        positions: np.ndarray,
        periods: np.ndarray,
        limits: np.ndarray,
        forward: bool,
    ) -> np.ndarray:
        """Count consecutive words after or before each position that match one period later."""
        lengths = np.zeros_like(positions)
        for power in reversed(range(int(limits.max(initial=0)).bit_length())):
            extended = np.minimum(lengths + (1 << power), limits)
            is_match = self._recurs(
                positions if forward else positions - extended, extended, periods
            )
            lengths[is_match] = extended[is_match]
        return lengths

    def _recurs(
        self, starts: np.ndarray, size: np.ndarray | int, periods: np.ndarray
    ) -> np.ndarray:
        """Check whether the `size` words at each start repeat one period later."""

        def hash_spans(span_starts: np.ndarray) -> np.ndarray:
            return (
                self._prefixes[span_starts + size].astype(np.int64)
                - self._prefixes[span_starts]
            )

        shifted = hash_spans(starts) * self._powers[periods]
        return ~((shifted - hash_spans(starts + periods)) % _HASH_PRIMES).any(axis=1)

    def _store(self, words: np.ndarray) -> None:
        start, self._size = self._size, self._size + len(words)
        while (capacity := len(self._words)) <= self._size:
            multipliers = np.array(
                [
                    pow(base, capacity, int(prime))
                    for base, prime in zip(_HASH_BASES, _HASH_PRIMES)
                ]
            )
            self._powers = np.vstack(
                [self._powers, np.int32(self._powers * multipliers % _HASH_PRIMES)]
            )
            self._prefixes = np.pad(self._prefixes, ((0, capacity), (0, 0)))
            self._words = np.pad(self._words, (0, capacity))
        self._words[start : self._size] = words
        terms = (
            np.asarray(words, np.int64)[:, None]
            * self._powers[start : self._size]
            % _HASH_PRIMES
        )
        sums = self._prefixes[start] + terms.cumsum(axis=0)
        self._prefixes[start + 1 : self._size + 1] = sums % _HASH_PRIMES
