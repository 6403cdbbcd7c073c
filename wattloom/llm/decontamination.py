"""Detect training documents that contain benchmark items.

Items are stored in a BM25 index of word n-grams. Each document passage is run as a query and
retrieves all items above their score threshold. A candidate item is a leak if its question or
answer n-grams are verified in the document. Case, punctuation and whitespace are ignored.

An item's threshold is the minimum score that a leak of it can have, so there are no false negatives
and the result is independent of index statistics. Ordinary prose shares few n-grams with any item,
which keeps the cost per passage nearly independent of the number of items.

The index is sent to the executors to avoid shuffling the documents. A benchmark too large for one
index is sharded. Each additional shard requires another scan of the texts; only its matches are
materialized, and a single join attaches them to the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import with_text_columns
from wattloom.llm.bm25 import BlockMaxIndex
from wattloom.llm.columns import as_text, unique_column_name
from wattloom.llm.hashing import mix64, ngram_hashes, string_hashes
from wattloom.llm.ragged import (
    slice_by_size,
    find_sorted,
    half_overlapping_windows,
    list_sums,
    offsets_of,
    parent_indices,
    select_lists,
    sorted_distinct,
)
from wattloom.llm.words import lower_case_words
from wattloom.operators.frames import summarize, union_all
from wattloom.sources.workspace import materialize

_QUERY_BATCH_SIZE = 1024
_NGRAM_BATCH_SIZE = 1 << 20
_SLOTS_PER_NGRAM = 16


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for leak detection.

    A question or answer is verified if the document contains at least `min_overlap` of its
    `ngram_words`-grams, or its full word sequence if it is shorter than one n-gram. An item is a
    leak if its verified n-grams reach the n-gram count of `min_words` consecutive words (capped at
    the item's total), and a single passage contains that many of the item's n-grams. Passages are
    `passage_words` long with 50% overlap.

    An item is also a leak if the document contains `quote_words` consecutive words of it,
    regardless of item length. `index_bytes` limits the shard size and does not affect the result.
    """

    passage_words: int = 128
    ngram_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    quote_words: int = 13
    index_bytes: int = 8 << 20

    def __post_init__(self):
        if not 1 <= self.ngram_words <= self.quote_words <= self.passage_words // 2:
            raise ValueError(
                "a quotation must hold an n-gram, and fit into half a passage"
            )


def with_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    settings: LeakSettings = LeakSettings(),
    text: str = "text",
    item_id: str = "item_id",
    question: str = "text",
    answer: str | None = None,
    output: str = "leaks",
) -> DataFrame:
    """Add `output`, a sorted array with (item_id, question_overlap, answer_overlap) for each leak.

    An item without an answer is split in half into a prompt and a continuation, provided both have
    at least `min_words`. Overlap is null for a part with no words. Items and documents with no
    words never match. Items are deduplicated, and item IDs may be null.
    """
    items_df = items_df.select(
        F.col(item_id).alias("item_id"),
        as_text(question).alias("question"),
        as_text(answer or F.lit("")).alias("answer"),
    )
    matches_col, extra_matches_col, join_key = (
        unique_column_name(docs_df, f"{output}_{suffix}")
        for suffix in ("found", "further", "key")
    )
    leak_type = f"struct<item_id {items_df.dtypes[0][1]}, question_overlap double, answer_overlap double>"
    text_hash = F.md5(as_text(text)).alias(join_key)

    def search_shard(df: DataFrame, shard: pa.Table) -> DataFrame:
        index = _ItemIndex(shard, settings)
        return with_text_columns(
            df, [text], f"`{matches_col}` array<{leak_type}>", index.find_leaks
        )

    def materialize_matches(shard: pa.Table) -> DataFrame:
        matched_df = search_shard(docs_df.select(text), shard).filter(
            F.size(matches_col) > 0
        )
        return materialize(
            matched_df.select(text_hash, matches_col).distinct(), "leaks"
        )

    shards = _shard_items(items_df, settings.index_bytes)
    checked_df = search_shard(docs_df, next(shards))
    leaks = F.col(matches_col)
    if match_dfs := list(map(materialize_matches, shards)):
        extra_matches_df = summarize(
            union_all(match_dfs),
            [join_key],
            **{extra_matches_col: F.flatten(F.collect_list(matches_col))},
        )
        checked_df = checked_df.select("*", text_hash).join(
            materialize(extra_matches_df, "leaks"), join_key, "left"
        )
        leaks = F.concat(matches_col, F.coalesce(extra_matches_col, F.array()))
    return checked_df.withColumn(output, F.sort_array(leaks)).drop(
        matches_col, extra_matches_col, join_key
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    settings: LeakSettings = LeakSettings(),
    **columns: str,
) -> DataFrame:
    """Drop documents that contain leaks. Column name arguments are forwarded to `with_leaks`."""
    leaks_col = unique_column_name(docs_df, "leaks")
    checked_df = with_leaks(docs_df, items_df, settings, output=leaks_col, **columns)
    return checked_df.filter(F.size(leaks_col) == 0).drop(leaks_col)


def _shard_items(items_df: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in hash-partitioned shards of up to roughly `index_bytes`."""
    total_bytes = items_df.selectExpr(
        "sum(octet_length(question) + octet_length(answer) + 16L)"
    ).first()[0]
    num_shards = (total_bytes or 0) // index_bytes + 1
    for shard_id in range(num_shards):
        shard_df = items_df.filter(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(num_shards)) == shard_id
        )
        yield shard_df.distinct().toArrow()


class _ItemIndex:
    """Search index for one shard of items, with the n-grams needed to verify candidates."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        self.settings = settings
        self.item_ids = items["item_id"].combine_chunks()
        texts = pa.concat_arrays(
            [items[name].combine_chunks() for name in ("question", "answer")]
        )
        words = lower_case_words(
            texts.take(np.arange(len(texts)).reshape(2, -1).T.ravel())
        )
        hashes = string_hashes(words.vocabulary)[words.codes]
        part_offsets = words.offsets.copy()
        question_lengths, answer_lengths = np.diff(part_offsets).reshape(-1, 2).T
        part_offsets[1::2] -= np.where(
            (answer_lengths == 0) & (question_lengths >= 2 * settings.min_words),
            question_lengths // 2,
            0,
        )

        self.part_ngrams = ngram_hashes(
            hashes, part_offsets, settings.ngram_words, keep_short=True
        )
        self.quotes = ngram_hashes(hashes, part_offsets[::2], settings.quote_words)
        sizes = np.minimum(np.diff(part_offsets), settings.ngram_words).tolist()
        self.ngram_sizes = {*sizes, settings.quote_words} - {0}

        min_ngrams = max(1, settings.min_words - settings.ngram_words + 1)
        self.enough = np.minimum(np.diff(self.part_ngrams[1][::2]), min_ngrams)
        self.index, self.term_sizes = self._indexed(hashes, part_offsets)
        # A hash bitmap of the item n-grams filters out most document n-grams before searching.
        item_ngrams = np.concatenate(
            [self.index.vocabulary, self.part_ngrams[0], self.quotes[0]]
        )
        self.occurs = np.zeros(_SLOTS_PER_NGRAM * len(item_ngrams) + 1, bool)
        self.occurs[item_ngrams % len(self.occurs)] = True

    def find_leaks(self, texts: pa.StringArray) -> list[pa.ListArray]:
        words = lower_case_words(texts)
        hashes = string_hashes(words.vocabulary)[words.codes]
        doc_indices, item_indices = self._retrieve(hashes, words.offsets)
        doc_ngrams = self._ngrams_of(
            sorted_distinct(doc_indices), hashes, words.offsets
        )
        part_indices = (2 * item_indices[:, None] + [0, 1]).ravel()
        counts = _count_matching_ngrams(
            doc_ngrams, np.repeat(doc_indices, 2), *self.part_ngrams, part_indices
        )
        match_counts, totals = (count.reshape(-1, 2) for count in counts)
        quote_counts, _ = _count_matching_ngrams(
            doc_ngrams, doc_indices, *self.quotes, item_indices
        )

        verified_counts = np.where(
            match_counts >= self.settings.min_overlap * totals, match_counts, 0
        ).sum(axis=1)
        is_leak = (verified_counts >= self.enough[item_indices]) | (quote_counts > 0)
        overlap_ratios = np.ma.divide(match_counts[is_leak], totals[is_leak])
        leaks = pc.make_struct(
            self.item_ids.take(item_indices[is_leak]),
            pa.array(overlap_ratios[:, 0]),
            pa.array(overlap_ratios[:, 1]),
            field_names=["item_id", "question_overlap", "answer_overlap"],
        )
        offsets = np.searchsorted(
            doc_indices[is_leak], np.arange(len(texts) + 1)
        ).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, leaks)]

    def _indexed(
        self, words: np.ndarray, parts: np.ndarray
    ) -> tuple[BlockMaxIndex, set[int]]:
        """Build the index and return it with the set of term lengths, in words.

        A part shorter than an n-gram, such as the answer "yes", would have a long posting list.
        It is indexed only if a leak could consist entirely of such short parts.
        """
        ngram_size = self.settings.ngram_words
        lengths = np.diff(parts)
        terms, offsets = ngram_hashes(words, parts[::2], ngram_size)
        is_short = (lengths > 0) & (lengths < ngram_size)
        min_matches = self.enough - is_short.reshape(-1, 2).sum(axis=1)
        short_indices = np.flatnonzero(is_short & np.repeat(min_matches <= 0, 2))
        short_terms = self.part_ngrams[0][self.part_ngrams[1][short_indices]]
        terms = np.insert(terms, offsets[short_indices // 2], short_terms)
        offsets += offsets_of(
            np.bincount(short_indices // 2, minlength=len(min_matches))
        )

        ngrams_per_quote = self.settings.quote_words - ngram_size + 1
        self.needed = np.minimum(
            np.where(min_matches > 0, min_matches, self.enough), ngrams_per_quote
        )
        return BlockMaxIndex(terms, offsets, enough=self.needed), {
            ngram_size,
            *lengths[short_indices].tolist(),
        }

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Query the index with each passage and return distinct (document, item) candidates."""
        positions, cursors, exhausted_cursor = self._cursors(words, offsets)
        starts, lengths, counts = half_overlapping_windows(
            offsets, self.settings.passage_words
        )
        term_starts, term_ends = np.searchsorted(positions, [starts, starts + lengths])
        doc_indices = parent_indices(counts)
        term_counts = term_ends - term_starts
        pairs = [np.zeros(0, np.int64)]
        # Batch queries with similar numbers of indexed terms, and skip those with none.
        passages = np.argsort(term_counts)[np.count_nonzero(term_counts == 0) :]
        for batch_start in range(0, len(passages), _QUERY_BATCH_SIZE):
            batch = passages[batch_start : batch_start + _QUERY_BATCH_SIZE]
            term_indices = term_starts[batch, None] + np.arange(term_counts[batch[-1]])
            in_passage = term_indices < term_ends[batch, None]
            queries = np.where(
                in_passage, cursors.take(term_indices, mode="clip"), exhausted_cursor
            )
            for query, item, _, match_counts in self.index.search(
                queries, threshold=1.0
            ):
                pairs.append(
                    (doc_indices[batch[query]] << 32 | item)[
                        match_counts >= self.needed[item]
                    ]
                )
        pairs = sorted_distinct(np.concatenate(pairs))
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _cursors(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sorted start positions and cursors of indexed terms, plus an exhausted cursor."""
        positions, terms = [], []
        for size in self.term_sizes:
            ngrams, ngram_offsets = ngram_hashes(words, offsets, size)
            candidates = np.flatnonzero(self.occurs[ngrams % len(self.occurs)])
            positions.append(
                candidates
                + (offsets - ngram_offsets)[
                    np.searchsorted(ngram_offsets, candidates, "right") - 1
                ]
            )
            terms.append(ngrams[candidates])
        positions = np.concatenate(positions)
        cursors = self.index.cursors(np.concatenate(terms))
        match_indices = np.flatnonzero(cursors != cursors[-1])
        match_indices = match_indices[np.argsort(positions[match_indices])]
        return positions[match_indices], cursors[match_indices], cursors[-1]

    def _ngrams_of(
        self, doc_indices: np.ndarray, words: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the documents' sorted candidate n-gram hashes, salted with the document index."""
        positions, offsets = select_lists(offsets, doc_indices)
        salted_hashes = []
        for size in self.ngram_sizes:
            ngrams, ngram_offsets = ngram_hashes(words[positions], offsets, size)
            candidates = np.flatnonzero(self.occurs[ngrams % len(self.occurs)])
            salted_hashes.append(
                ngrams[candidates]
                ^ mix64(doc_indices)[
                    np.searchsorted(ngram_offsets, candidates, "right") - 1
                ]
            )
        return np.sort(np.concatenate(salted_hashes))


def _count_matching_ngrams(
    doc_ngrams: np.ndarray,
    doc_indices: np.ndarray,
    ngrams: np.ndarray,
    offsets: np.ndarray,
    list_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matched and total n-gram counts for each (document, n-gram list) pair."""
    totals = np.diff(offsets)[list_indices]
    match_counts = np.zeros_like(totals)
    for batch in slice_by_size(totals, _NGRAM_BATCH_SIZE):
        positions, batch_offsets = select_lists(offsets, list_indices[batch])
        lookup_keys = ngrams[positions] ^ np.repeat(
            mix64(doc_indices[batch]), totals[batch]
        )
        match_counts[batch] = list_sums(
            find_sorted(doc_ngrams, lookup_keys) >= 0, batch_offsets, np.int64
        )
    return match_counts, totals
