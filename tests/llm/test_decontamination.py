"""Tests that BM25 retrieval matches brute-force scoring and only real leaks pass verification."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words,
)
from tests.support import LARGE_DATA_CONF, collect_rows, settings
from wattloom.llm import decontamination, queries
from wattloom.llm.bm25 import K1, B, BlockMaxIndex
from wattloom.llm.decontamination import LeakSettings, drop_contaminated, with_leaks
from wattloom.llm.ragged import offsets_of
from wattloom.operators.frames import small_frame

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_bm25_scores(entries, query):
    doc_freq = Counter(word for entry in entries for word in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    for entry in entries:
        length_norm = K1 * (1 - B + B * len(entry) / mean_length)
        weights = {
            word: math.log((len(entries) + 1) / (doc_freq[word] + 0.5))
            * count
            / (count + length_norm)
            for word, count in Counter(entry).items()
        }
        yield sum(weights.get(word, 0) for word in set(query)) / (
            sum(weights.values()) or 1
        )


@pytest.mark.parametrize("block_size", [1, 4, 32])
@pytest.mark.parametrize("threshold", [0.05, 0.37, 1.0])
def test_block_max_search_matches_brute_force(block_size, threshold):
    rng = np.random.default_rng(block_size)
    entries = [(rng.zipf(1.3, rng.integers(0, 12)) % 300).tolist() for _ in range(150)]
    query_terms = rng.zipf(1.2, (40, 30)) % 400
    flat_terms = np.array([word for entry in entries for word in entry])
    index = BlockMaxIndex(flat_terms, offsets_of(list(map(len, entries))), block_size)
    batches = index.search(index.cursors(np.arange(400))[query_terms], threshold)
    actual = {
        (query, entry): score
        for batch in batches
        for query, entry, score, _ in zip(*batch)
    }
    expected = {
        (query, entry): score
        for query, terms in enumerate(query_terms.tolist())
        for entry, score in enumerate(brute_force_bm25_scores(entries, terms))
        if score >= threshold - 1e-9
    }
    assert expected and actual == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("index_bytes", [1 << 20, 9000])
def test_detects_exact_reformatted_edited_and_partial_leaks(spark, index_bytes):
    items = [words(seed, 40) for seed in range(50)] + [words(50, 400)]
    leaks = {
        3: " ".join(items[3]),
        4: "!!\n".join(items[4]).upper(),
        5: " ".join(
            "typo" if n in (9, 29) else word for n, word in enumerate(items[5])
        ),
        6: " ".join(items[6][:22]),
        9: " ".join(items[9][13:27]),
        50: " ".join(items[50][100:140]),
    }
    texts = [
        f"{generate_text(100 + n, 57 * n)} {leak} {generate_text(-n)}"
        for n, leak in leaks.items()
    ]
    texts += [
        " ".join(sorted(items[7])),
        " ".join(items[8][:6]),
        generate_text(999, 5000),
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = small_frame(
        spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    result_df = with_leaks(
        documents(spark, texts), benchmark_df, LeakSettings(index_bytes=index_bytes)
    )
    actual = collect_by_id(result_df, "leaks.item_id")
    assert [actual[n] for n in range(len(texts))] == [[n] for n in leaks] + [[]] * (
        len(texts) - 6
    )


def test_leaks_match_ngram_scan_regardless_of_index_sharding(spark):
    rng, vocabulary = random.Random(5), words(0, 2000)
    zipf_weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    items = [
        rng.choices(vocabulary, zipf_weights, k=rng.randint(40, 400))
        for _ in range(200)
    ]
    items[0][10:30] = ["la"] * 20

    def make_text_with_excerpt(item, count):
        start = rng.randint(0, len(item) - count)
        prefix, suffix = (
            rng.choices(vocabulary, zipf_weights, k=rng.randint(0, 200)) for _ in "ba"
        )
        return prefix + item[start : start + count] + suffix

    def extract_ngrams(tokens):
        return {tuple(tokens[n : n + 13]) for n in range(len(tokens) - 12)}

    texts = [
        make_text_with_excerpt(item, count) for item in items for count in (9, 13, 15)
    ] + [["la"] * 13]
    item_ngrams = list(enumerate(map(extract_ngrams, items)))
    expected = [
        [n for n, ngrams in item_ngrams if ngrams & doc_ngrams]
        for doc_ngrams in map(extract_ngrams, texts)
    ]
    docs = documents(spark, map(" ".join, texts))
    benchmark_df = small_frame(
        spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    unsharded, sharded = (
        collect_by_id(
            with_leaks(docs, benchmark_df, LeakSettings(index_bytes=size)), "leaks"
        )
        for size in (1 << 20, 120_000)
    )
    assert [
        [leak.item_id for leak in unsharded[n]] for n in range(len(texts))
    ] == expected
    assert unsharded == sharded


def test_sharded_benchmark_materializes_hits_without_text(spark, monkeypatch):
    materialized_columns = []
    original_materialize = decontamination.materialize

    def materialize_spy(df, purpose):
        materialized_columns.append(df.columns)
        return original_materialize(df, purpose)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [generate_text(seed, 30) for seed in range(12)]
    benchmark_df = small_frame(spark, list(enumerate(items)), ITEMS_SCHEMA)
    docs = documents(spark, [" ".join(items), items[5], None]).selectExpr(
        "*", "1 as leaks_key"
    )
    with settings(spark, LARGE_DATA_CONF):
        result_df = with_leaks(
            docs.union(docs), benchmark_df, LeakSettings(index_bytes=1000)
        )
        actual = [
            (doc_id, list(item_ids))
            for doc_id, item_ids in collect_rows(result_df, "doc_id", "leaks.item_id")
        ]
    assert result_df.columns == [*docs.columns, "leaks"]
    assert sorted(actual) == sorted([(0, list(range(12))), (1, [5]), (2, [])] * 2)
    assert len(materialized_columns) > 2 and not any(
        "text" in columns for columns in materialized_columns
    )


def test_verifies_question_and_answer_separately(spark):
    # Synthetic benchmark items.
    rows = [
        ("long", generate_text(1, 20), "Quuxville"),
        ("short", "Who wrote it?", "Nobody Q"),
    ]
    benchmark_df = small_frame(spark, rows, "name string, q string, a string")
    texts = [
        f"{generate_text(1, 20)} Quuxville",
        generate_text(1, 20),
        "Quuxville",
        "who wrote it",
    ]
    docs = documents(spark, [*texts, "Who wrote it? It was Nobody Q."])
    actual = collect_by_id(
        with_leaks(docs, benchmark_df, item_id="name", question="q", answer="a"),
        "leaks",
    )
    expected = [[("long", 1, 1)], [("long", 1, 0)], [], [], [("short", 1, 1)]]
    assert [list(map(tuple, actual[doc_id])) for doc_id in range(5)] == expected


def test_handles_edge_case_items_long_text_and_column_name_collisions(spark):
    benchmark_df = small_frame(
        spark,
        [(None, generate_text(1)), (None, generate_text(1)), (2, None), (3, "?")],
        ITEMS_SCHEMA,
    )
    docs = documents(
        spark, [f"{generate_text(2, 400_000)} {generate_text(1)}", "?", None]
    )
    docs = docs.union(docs).selectExpr("*", "1 as leaks", "2 as found")
    assert collect_by_id(with_leaks(docs, benchmark_df), "leaks.item_id") == {
        0: [None],
        1: [],
        2: [],
    }
    assert sorted(
        map(tuple, drop_contaminated(docs, benchmark_df).drop("text").collect())
    ) == [(doc_id, 1, 2) for doc_id in (1, 1, 2, 2)]


def test_handles_empty_tables(spark):
    docs = documents(spark, [generate_text(1)])
    benchmark_df = small_frame(spark, [(1, generate_text(1))], ITEMS_SCHEMA)
    assert drop_contaminated(docs, small_frame(spark, [], ITEMS_SCHEMA)).count() == 1
    assert with_leaks(documents(spark, []), benchmark_df).isEmpty()


def test_leaks_match_substring_search_on_sample_tables(spark, larger_folder):
    docs = collect_by_id(queries.read_table(spark, larger_folder, "documents"), "text")
    items = collect_by_id(queries.read_table(spark, larger_folder, "benchmark"), "text")
    actual = collect_by_id(
        queries.benchmark_leaks(spark, larger_folder), "contaminated", "leaks.item_id"
    )
    for doc_id, text in docs.items():
        expected_ids = sorted(
            item_id for item_id in items if items[item_id].casefold() in text.casefold()
        )
        assert actual[doc_id] == (bool(expected_ids), expected_ids)
