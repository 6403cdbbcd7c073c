"""Tests that similar SimHash fingerprints share a blocking key and groups match brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import LARGE_DATA_CONF, collect_rows, settings
from wattloom.llm import golay, queries
from wattloom.llm.ragged import sorted_distinct
from wattloom.llm.simhash import (
    SimHashSettings,
    fingerprint_groups,
    simhash_groups,
    with_simhash,
)
from wattloom.operators.frames import small_frame


def to_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def reference_simhash(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, bool(words)))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + size]), 42) for n in starts], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=4):
    ids = np.array(list(fingerprints))
    bits = np.array(list(fingerprints.values()), np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    roots = ids
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, ids.max()).min(axis=1), roots
    ):
        roots = new_roots
    return dict(zip(fingerprints, roots.tolist()))


def test_nearest_codeword_is_within_three_bits_and_others_within_four():
    codewords = np.zeros(1, np.int64)
    for shift in range(golay.INDEX_BITS):
        codewords = np.sort(
            np.append(codewords, codewords ^ golay.GENERATOR_POLYNOMIAL << shift)
        )
    segments = np.random.default_rng(1).integers(0, 1 << golay.LENGTH, 2000)
    for segment, indices in zip(segments, golay.nearby_codeword_indices(segments)):
        distances = np.bitwise_count(codewords ^ segment)
        assert [indices[0]] == np.flatnonzero(distances <= 3).tolist()
        assert sorted(indices[indices >= 0]) == np.flatnonzero(distances <= 4).tolist()


@pytest.mark.parametrize("fine", [False, True])
@pytest.mark.parametrize("errors", range(5))
def test_fingerprints_within_hamming_distance_four_share_a_key(errors, fine):
    masks = to_int64(
        [sum(bits) for bits in combinations([1 << n for n in range(64)], errors)]
    )
    rng = np.random.default_rng(errors)
    for batch in np.array_split(masks, len(masks) // 20_000 + 1):
        originals = rng.integers(-(2**63), 2**63, len(batch))
        sides = (
            golay.fuzzy_keys(side, fine) for side in (originals, originals ^ batch)
        )
        entries = np.sort(
            np.concatenate([row_indices << 40 | keys for row_indices, keys in sides])
        )
        assert len(np.unique(entries[1:][entries[1:] == entries[:-1]] >> 40)) == len(
            batch
        )


@pytest.mark.parametrize(
    ("fine", "count", "one_in"), [(False, 48, 5_000), (True, 180, 100_000)]
)
def test_keys_are_distinct_with_bounded_count_and_collision_rate(fine, count, one_in):
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    row_indices, keys = golay.fuzzy_keys(fingerprints, fine)
    assert len(sorted_distinct(row_indices << 40 | keys)) == len(keys) < count * 20_000
    bucket_sizes = np.unique(keys, return_counts=True)[1]
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / 20_000**2 < 1 / one_in


def test_fingerprints_match_reference_for_edge_cases_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Ä B\x0bc",
        "a b c d e f",
        "a b c d e " * 9,
        generate_text(1, 150_000),
    ]
    docs = documents(spark, texts).selectExpr("*", "'x' as simhash").coalesce(1)
    expected = to_int64([reference_simhash(text, 5) for text in texts]).tolist()
    assert collect_by_id(with_simhash(docs), "simhash") == dict(enumerate(expected))


@pytest.mark.parametrize(
    "chosen",
    [
        SimHashSettings(max_distance=2, fine_above=1000, crowded_members=5000),
        SimHashSettings(crowded_members=40, block_members=256),
    ],
    ids=["whole buckets", "tiles"],
)
def test_groups_match_brute_force_for_chains_and_dense_cluster(spark, chosen):
    rng = random.Random(2)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centre, values = rng.getrandbits(64), [0]
    for _ in range(600):
        values.append(flip_bits(values[-1], rng.choice([0, 2, 4, 4, 4, 5])))
    values += [
        flip_bits(centre, rng.choice([2, 3, 9]), range(22, 64)) for _ in range(900)
    ]
    ids = rng.sample(range(-1000, 1000), len(values))
    hashed = small_frame(
        spark, list(zip(ids, to_int64(values).tolist())), "id long, simhash long"
    )
    with settings(spark, LARGE_DATA_CONF):
        actual = collect_by_id(fingerprint_groups(hashed, chosen), "component_id")
    assert actual == brute_force_components(dict(zip(ids, values)), chosen.max_distance)
    assert 100 < len(set(actual.values())) < len(actual)


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    rows = [
        (4, None),
        (3, " "),
        (None, generate_text(1)),
        *[(7, generate_text(1))] * 2,
        (9, generate_text(1).upper()),
    ]
    docs = small_frame(spark, rows, "doc_id long, text string").selectExpr(
        "*", "1 id", "2 root"
    )
    actual = sorted(
        collect_rows(simhash_groups(docs), "doc_id", "component_id", "kept"), key=str
    )
    duplicates = [(7, 7, True)] * 2
    assert actual == [
        (3, 3, True),
        (4, 3, False),
        *duplicates,
        (9, 7, False),
        (None, None, True),
    ]
    assert simhash_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        SimHashSettings(max_distance=5)


def test_matches_reference_on_sample_documents(spark, larger_folder):
    texts = collect_by_id(queries.read_table(spark, larger_folder, "documents"), "text")
    fingerprints = {
        doc_id: reference_simhash(text, 4) for doc_id, text in texts.items()
    }
    roots = brute_force_components(fingerprints)
    actual = collect_by_id(
        queries.simhash_components(spark, larger_folder), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", roots[doc_id]) for doc_id in texts
    }
