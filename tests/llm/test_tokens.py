"""Tests that token IDs match the reference tokenizer and histogram stats match direct counts."""

import math
import os
from collections import Counter
from functools import cache
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import collect_rows
from wattloom.llm import queries
from wattloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from wattloom.llm.tokenization import DEFAULT_TOKENIZER, Encoder

FRAGMENTS = [
    *"aZ1.,!\n\t\r'é日\x00\x1c\x7f\x85\u00a0\u2003\u3000",
    " ",
    " ",
    "'s",
    "'ll",
    "the",
]
FRAGMENTS += ["<|endoftext|>", "\U0001f600"]


@cache
def load_tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(text, name=DEFAULT_TOKENIZER):
    return load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=8)
)
def test_chunked_encoding_matches_whole_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(reference_token_ids, texts))


def test_literal_encoding_of_special_tokens_is_opt_in(encoder):
    text = "a <|endoftext|> b"
    literal_tokenizer = Tokenizer.from_str(load_tokenizer().to_str())
    literal_tokenizer.encode_special_tokens = True
    assert encode_texts(encoder, [text]) == [[64, 220, 50256, 275]]
    assert encode_texts(Encoder(literal_specials=True), [text]) == [
        literal_tokenizer.encode(text).ids
    ]


def test_query_pieces_and_lengths_match_reference_tokenizer(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        f"{generate_text(1, 900)}  <|endoftext|>\n{generate_text(2)}",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, ids in enumerate([*reference_token_ids(text), 2] for text in texts):
        for piece, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -1024)[::-1]])
        ):
            checksum = crc32(np.array(ids[start:end], "<u4").tobytes())
            expected.append((doc_id, piece, start, end - start, checksum))
    pieces = queries.packed_pieces(spark, str(tmp_path))
    assert (
        sorted(collect_rows(pieces, "doc_id", "piece", "start", "length", "ids_crc32"))
        == expected
    )
    histogram = queries.token_length_histogram(spark, str(tmp_path))
    length_counts = Counter(len(reference_token_ids(text)) for text in texts)
    assert dict(collect_rows(histogram, "n_tokens", "documents")) == length_counts


def test_other_tokenizer_type_falls_back_to_whole_text_encoding():
    name = "word_bpe_49k.json"
    texts = ["Hello,  World", "", generate_text(1)]
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert encode_texts(encoder, texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_histogram_totals_quantiles_and_truncation_match_direct_counts(spark, encoder):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 7, n % 7 * 300) for n in range(21)),
        generate_text(9, 60_000),
    ]
    lengths = sorted(len(reference_token_ids(text)) for text in texts)
    docs = documents(spark, texts).selectExpr("*", "'x' as n_tokens", "1 as documents")
    histogram = length_histogram(docs, encoder)

    rows = histogram.collect()
    assert sorted(row.n_tokens for row in rows for _ in range(row.documents)) == lengths
    for row in rows:
        assert (row.total_documents, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.share_at_most == pytest.approx(
            sum(n <= row.n_tokens for n in lengths) / 30
        )

    deciles = collect_by_id(
        length_quantiles(histogram, [n / 10 for n in range(11)]), "n_tokens"
    )
    assert deciles == {n / 10: lengths[max(0, math.ceil(n * 3) - 1)] for n in range(11)}
    limits = [0, 1, lengths[15], 4096, 10**10]
    for limit, truncated_docs, kept_tokens, dropped_tokens in collect_rows(
        truncated_totals(histogram, limits)
    ):
        assert truncated_docs == sum(length > limit for length in lengths)
        assert (kept_tokens, kept_tokens + dropped_tokens) == (
            sum(min(n, limit) for n in lengths),
            sum(lengths),
        )


def test_handles_empty_input(spark, encoder):
    histogram = length_histogram(documents(spark, []), encoder)
    assert histogram.isEmpty()
    assert collect_rows(length_quantiles(histogram, [0.5])) == [(0.5, None)]
    assert collect_rows(truncated_totals(histogram, [8])) == [(8, 0, 0, 0)]
