"""Tests that near-duplicate groups match an all-pairs comparison regardless of partitioning."""

import random
import re
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words,
)
from tests.support import LARGE_DATA_CONF, collect_rows, settings
from wattloom.llm import minhash, near_duplicates, queries
from wattloom.llm.components import connected_components
from wattloom.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from wattloom.operators.frames import small_frame

FOUR_WORD_SHINGLE_SETTINGS = NearDuplicateSettings(shingle_words=4)


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_groups(texts):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(tokens[n : n + 4]) for n in range(max(len(tokens) - 3, bool(tokens)))
        }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 5 * n >= 4 * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return {
        node: (len(shingles[node]), root, node == root) for node, root in roots.items()
    }


def make_near_duplicate_texts():
    """Generate variants of three texts, identical to barely similar, plus a sliding-window chain."""
    rng, texts = random.Random(5), []
    for index in range(150):
        variant = words(index % 3, 120)
        for position in rng.sample(range(120), rng.randint(0, 6)):
            variant[position] = rng.choice(["X", "y"])
        texts.append(" ".join(variant))
    return texts + [
        " ".join(words(9, 400)[step * 10 : step * 10 + 100]) for step in range(25)
    ]


@pytest.mark.parametrize("block_bytes", [4 << 20, 12 << 10])
def test_groups_match_brute_force(spark, block_bytes):
    boundary_texts = [
        generate_text(77, 11),
        generate_text(77, 13),
        generate_text(78, 10),
        generate_text(78, 12),
    ]
    texts = [
        *make_near_duplicate_texts(),
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\tB ",
        "É",
        "é",
        *boundary_texts,
    ]
    with settings(spark, LARGE_DATA_CONF):
        options = replace(FOUR_WORD_SHINGLE_SETTINGS, block_bytes=block_bytes)
        groups_df = near_duplicate_groups(documents(spark, texts), options)
        actual = collect_by_id(groups_df, "n_shingles", "component_id", "kept")
    assert actual == brute_force_groups(dict(enumerate(texts)))


def test_groups_match_brute_force_on_sample_table(spark, sample_folder):
    texts = collect_by_id(queries.read_table(spark, sample_folder, "documents"), "text")
    groups_df = queries.near_duplicate_components(spark, sample_folder)
    assert collect_by_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == brute_force_groups(texts)


@pytest.mark.parametrize("limit", [19, FOUR_WORD_SHINGLE_SETTINGS.max_distance, 59])
def test_signatures_within_hamming_limit_share_a_masked_chunk(limit):
    rng = np.random.default_rng(limit)
    signature = minhash.compute_signatures(
        *minhash.shingle_sets(pa.array([generate_text(1)]), 4)
    )[0]
    for _ in range(200):
        # Errors that are spread evenly over the chunks are the worst case.
        positions, mutated = [rng.permutation(5) for _ in signature], signature.copy()
        for error_index in range(limit):
            round_index, chunk = divmod(error_index, minhash.NUM_CHUNKS)
            mutated[chunk] ^= rng.integers(1, 4096) << (
                12 * positions[chunk][round_index]
            )
        assert minhash.hamming_distances(signature, mutated) == limit
        assert any(
            (signature & mask == mutated & mask).any()
            for mask in minhash.error_masks(limit)
        )


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(2)
    path = rng.sample(range(-60, 60), 120)
    edges = [*zip(path, path[1:]), *((2**60, 2**60 + n) for n in range(-40, 40))]
    edges += [(rng.randint(100, 300), rng.randint(100, 300)) for _ in range(120)]
    edges_df = small_frame(
        spark, [*edges, *edges[:9], (None, 1)], "left long, right long"
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = sorted(collect_rows(connected_components(edges_df, edges_per_task=70)))
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 350_000)
    rows = [
        (5, long_text),
        (3, long_text + " end"),
        (3, long_text + " end"),
        (None, long_text),
        (7, None),
        (8, None),
    ]
    docs = small_frame(spark, rows, "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as loser", "2 as text_hash", "3 as kept", "4 as id")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(map(str, collect_rows(deduped_df, "doc_id"))) == [
        "(3,)",
        "(7,)",
        "(8,)",
        "(None,)",
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_prunes_templated_pages_without_missing_near_duplicates(spark, monkeypatch):
    candidate_dfs = []
    original_linked_components = near_duplicates.linked_components

    def linked_components_spy(members, *args):
        candidate_dfs.append(members)
        return original_linked_components(members, *args)

    monkeypatch.setattr(near_duplicates, "linked_components", linked_components_spy)
    pages = [
        f"{generate_text(0, 120)} {generate_text(seed, 35)}" for seed in range(1, 301)
    ]
    docs = documents(spark, [*pages, pages[7] + " again", "so " + pages[9]])
    groups_df = near_duplicate_groups(docs, NearDuplicateSettings(block_bytes=200_000))
    assert collect_by_id(groups_df.filter("not kept"), "component_id") == {
        300: 7,
        301: 9,
    }
    assert sorted(collect_rows(candidate_dfs[-1], "id")) == [(7,), (9,), (300,), (301,)]
