"""Tests that sequence packing preserves tokens, respects capacity and reports valid bounds."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.llm.test_tokens import reference_token_ids
from wattloom.llm.bins import best_fit_decreasing, lower_bound
from wattloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from wattloom.operators.frames import small_frame


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {(*loads, first)}
    options |= {
        (*loads[:n], load + first, *loads[n + 1 :]) for n, load in enumerate(loads)
    }
    return min(
        brute_force_min_bins(rest, capacity, option)
        for option in options
        if max(option) <= capacity
    )


def group_by_sequence(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return sequences


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8), st.integers(20, 25))
def test_best_fit_matches_reference_and_lower_bound_is_valid(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        loads.remove(best_load) if best_load else None
        loads.append(best_load + length)
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)
    assert (
        lower_bound(np.array(lengths), capacity)
        <= brute_force_min_bins(lengths, capacity)
        <= len(loads)
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15


def test_documents_round_trip_through_packed_sequences(spark, encoder):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 62,
        *(generate_text(n, n) for n in range(60)),
        generate_text(0, 9000),
    ]
    docs = documents(spark, texts).selectExpr("*", "1 as piece", "2 as length")
    packed = pack_pieces(tokenize_and_split(docs, encoder, 64, 2), 64)
    rows = packed.collect()
    sequences = collect_by_id(assemble_sequences(packed), "ids")
    assert len(group_by_sequence(rows, 64)) <= sum(row.length for row in rows) / 64 + 3

    ids_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        ids_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert ids_by_doc == {
        doc_id: [*reference_token_ids(text), 2] for doc_id, text in enumerate(texts)
    }


def test_exchanges_reduce_sequence_count_and_keep_bounds_valid(spark):
    rng = random.Random(1)
    pieces = small_frame(
        spark, [(rng.randint(1, 99),) for _ in range(3000)], "length long"
    )
    counts = []
    for exchanges in (0, None):
        rows = pack_pieces(
            pieces, 100, partition_pieces=60, max_exchanges=exchanges
        ).collect()
        counts.append(len(group_by_sequence(rows, 100)))
        assert len(rows) == 3000
        for partition in {row.partition_id for row in rows}:
            partition_rows = [row for row in rows if row.partition_id == partition]
            ((n_sequences, bound),) = {
                (row.partition_sequences, row.partition_bound) for row in partition_rows
            }
            assert (
                sum(row.length for row in partition_rows) / 100 <= bound <= n_sequences
            )
            assert n_sequences == len(group_by_sequence(partition_rows, 100))
    assert counts[1] < counts[0]


def test_handles_duplicates_invalid_lengths_and_column_name_collisions(spark):
    lengths = [(4,), (4,), (4,), (0,), (8,), (None,), (9,), (-1,)]
    pieces = small_frame(spark, lengths, "length int").selectExpr(
        "*", "7 as item", "'x' as offset"
    )
    rows = pack_pieces(pieces, 8).collect()
    assert {row.item for row in rows} == {7}
    assert {row.length for row in rows if row.sequence_id is None} == {None, 9, -1}
    assert (
        len(group_by_sequence([row for row in rows if row.sequence_id is not None], 8))
        == 3
    )


def test_handles_null_ids_and_empty_input(spark, encoder):
    docs = small_frame(spark, [(None, "a"), (None, None)], "doc_id long, text string")
    assert (
        len(
            group_by_sequence(
                pack_pieces(tokenize_and_split(docs, encoder, 8, 2), 8).collect(), 8
            )
        )
        == 1
    )
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), encoder, 8, 2), 8
    ).isEmpty()
