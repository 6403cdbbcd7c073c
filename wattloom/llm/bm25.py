"""A BM25 inverted index that uses block-max WAND to find all entries above a score threshold.

Term weights are normalized per entry so that matching all its terms, or a given number of its
lowest-weighted tokens, scores 1. Posting lists are split into blocks at shared entry id boundaries,
and each block stores its maximum weight (Ding and Suel, 2011). Thousands of queries advance their
cursors in lockstep, so each step is a single vectorized operation.
"""

from collections.abc import Iterator

import numpy as np

from wattloom.llm.ragged import (
    find_sorted,
    list_sums,
    offsets_of,
    parent_indices,
    ranges,
    select_lists,
)

# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-4


def bm25_weights(
    words: np.ndarray, offsets: np.ndarray, enough: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build (entry, term, frequency, weight) postings from lists of term ids, sorted by entry.

    A query that matches `enough` of an entry's tokens (all by default) scores at least 1 on it.
    """
    lengths = np.diff(offsets)
    postings, term_freqs = np.unique(
        parent_indices(lengths) << 32 | words, return_counts=True
    )
    entries = postings >> 32
    terms = postings & 0xFFFFFFFF
    doc_freqs = np.bincount(terms)[terms]
    idf = np.log1p((len(lengths) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    relative_length = lengths[entries] * len(lengths) / max(len(words), 1)
    weights = (
        idf * term_freqs * (K1 + 1) / (term_freqs + K1 * (1 - B + B * relative_length))
    )

    parents = parent_indices(lengths)
    token_weights = np.repeat(weights / term_freqs, term_freqs)
    is_lowest = ranges(0, lengths) < (lengths if enough is None else enough)[parents]
    norms = np.bincount(
        parents, token_weights[np.lexsort((token_weights, parents))] * is_lowest
    )
    return entries, terms, term_freqs, weights / norms[entries]


class BlockMaxIndex:
    """An inverted index over entries given as lists of term hashes.

    A cursor is a posting block id. Ids are ordered by entry range first, so sorting a query's
    cursors orders them by position. The last id is a sentinel for an exhausted posting list.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        block_size: int = 32,
        enough: np.ndarray | None = None,
    ):
        self.vocabulary, term_ids = np.unique(words, return_inverse=True)
        entries, terms, term_freqs, weights = bm25_weights(term_ids, offsets, enough)

        # Cluster entries by their most common term, so posting lists have long gaps to skip.
        cluster_keys = np.zeros(len(offsets) - 1, np.int64)
        np.maximum.at(cluster_keys, entries, np.bincount(terms)[terms] << 32 | terms)
        self._entries = np.argsort(cluster_keys, kind="stable")
        spans, lanes = np.divmod(np.argsort(self._entries)[entries], block_size)

        keys, blocks = np.unique(spans << 32 | terms, return_inverse=True)
        self._exhausted = len(keys)
        self._span = np.append(keys >> 32, len(offsets)).astype(np.int32)
        self._term = np.append(keys & 0xFFFFFFFF, len(self.vocabulary))
        order = np.argsort(blocks, kind="stable")
        self._block_size = block_size
        self._postings = offsets_of(np.bincount(blocks))
        self._lanes = np.int16(lanes[order])
        self._weights = np.float32(weights[order])
        self._frequencies = np.int32(term_freqs[order])
        self._block_max = np.zeros(len(keys) + 1, np.float32)
        np.maximum.at(self._block_max, blocks[order], self._weights)
        list_max = np.zeros(len(self.vocabulary) + 1, np.float32)
        np.maximum.at(list_max, self._term, self._block_max)
        self._list_max = list_max[self._term]

        self._by_term = np.argsort(self._term, kind="stable").astype(np.int32)
        self._skip_keys = (self._term << 32 | self._span)[self._by_term]
        self._next = self._seek(self._term, self._span + 1)
        self._first = self._seek(np.arange(len(self.vocabulary) + 1), 0)

    def cursors(self, words: np.ndarray) -> np.ndarray:
        """Return a cursor at the start of each word's posting list, then an exhausted cursor."""
        return self._first[np.append(find_sorted(self.vocabulary, words), -1)]

    def search(
        self, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of all (query, entry, score, matched token count) that reach `threshold`.

        Each query is a row of `cursors`. Duplicate words in a query count once.
        """
        cursors = np.sort(queries, axis=1)
        query_ids = np.arange(len(queries))
        cursors[:, 1:][cursors[:, 1:] == cursors[:, :-1]] = self._exhausted
        min_bound = np.float32(threshold * (1 - _ROUNDING_TOLERANCE))
        while len(cursors):
            cursors.sort(axis=1)
            width = np.searchsorted(cursors.min(axis=0), self._exhausted)

            # The pivot is the first cursor whose cumulative upper bound reaches the threshold.
            reached = (
                self._list_max.take(cursors[:, : width + 1]).cumsum(axis=1) >= min_bound
            )
            active = np.flatnonzero(reached[:, -1])
            pivots = self._span[cursors[active, reached.argmax(axis=1)[active]]]
            cursors = cursors[active, :width]
            query_ids = query_ids[active]
            pivot_start, pivot_end = np.searchsorted(
                self._span, [pivots, pivots + 1]
            ).astype(np.int32)

            flat = cursors.reshape(-1)
            lagging = np.flatnonzero(cursors < pivot_start[:, None])
            flat[lagging] = self._next.take(flat[lagging])
            lagging = np.flatnonzero(cursors < pivot_start[:, None])
            flat[lagging] = self._seek(
                self._term[flat[lagging]], pivots[lagging // max(width, 1)]
            )

            # Read postings only where the block-max upper bound also reaches the threshold.
            at_pivot = np.flatnonzero(cursors < pivot_end[:, None])
            blocks = flat[at_pivot]
            offsets = np.searchsorted(at_pivot, np.arange(len(cursors) + 1) * width)
            candidates = np.flatnonzero(
                list_sums(self._block_max.take(blocks), offsets) >= min_bound
            )
            positions, offsets = select_lists(offsets, candidates)
            scores, n_matched = self._scores(blocks[positions], offsets)
            rows, lanes = np.nonzero(
                scores >= threshold * (1 - _ROUNDING_TOLERANCE / 2)
            )
            entries = self._entries[pivots[candidates[rows]] * self._block_size + lanes]
            yield query_ids[candidates[rows]], entries, scores[rows, lanes], n_matched[
                rows, lanes
            ]
            flat[at_pivot] = self._next.take(blocks)

    def _scores(self, blocks: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return per-entry scores and matched token counts for each list of same-range blocks."""
        postings, bounds = select_lists(self._postings, blocks)
        cells = (
            parent_indices(np.diff(bounds[offsets])) * self._block_size
            + self._lanes[postings]
        )
        shape = len(offsets) - 1, self._block_size
        arrays = self._weights[postings], self._frequencies[postings]
        return [
            np.bincount(cells, values, shape[0] * shape[1]).reshape(shape)
            for values in arrays
        ]

    def _seek(self, terms: np.ndarray, spans: np.ndarray | int) -> np.ndarray:
        """Return each term's first block at or after the given entry range."""
        positions = np.searchsorted(self._skip_keys, terms << 32 | spans)
        blocks = self._by_term[np.minimum(positions, self._exhausted)]
        return np.where(self._term[blocks] == terms, blocks, np.int32(self._exhausted))
