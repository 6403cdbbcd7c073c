"""Vectorized word splitting, dictionary-encoded so expensive work runs once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.batches import to_binary_array, get_string_buffers, iter_text_chunks
from wattloom.llm.ragged import offsets_of, select_lists

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_FOLD_ASCII = bytes(
    code if code > 127 else ord(chr(code).lower() if chr(code).isalnum() else " ")
    for code in range(256)
)


class Words(NamedTuple):
    """Dictionary-encoded words. Text `n` contains `vocabulary[codes[offsets[n]:offsets[n + 1]]]`."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def split_at_bounds(data: np.ndarray, bounds: np.ndarray, offsets: np.ndarray) -> Words:
    """Split UTF-8 bytes into words at `bounds`, grouping the words into texts by `offsets`."""
    encoded = to_binary_array(data, bounds).view(pa.string()).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
    )


def split_at_whitespace(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
    data, offsets = get_string_buffers(texts)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    word_bytes = np.frombuffer(data.tobytes().translate(None, b" \t\n\v\f\r"), np.uint8)
    return split_at_bounds(
        word_bytes, offsets_of(lengths), np.searchsorted(starts, offsets)
    )


def lower_case_words(texts: pa.StringArray) -> Words:
    """Split texts into lowercase words made of Unicode letters, marks and digits."""
    data, offsets = get_string_buffers(texts)
    normalized = np.frombuffer(data.tobytes().translate(_FOLD_ASCII), np.uint8)
    chunks = split_at_whitespace(to_binary_array(normalized, offsets).view(pa.string()))

    # ASCII is already normalized. Unicode rules are slower, so apply them once per distinct chunk.
    lowercased = pc.utf8_lower(chunks.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), _NON_WORD_PATTERN, " "
    )
    words = split_at_whitespace(
        pc.replace_with_mask(lowercased, has_non_alnum, cleaned)
    )
    if not len(cleaned):
        return Words(words.vocabulary, words.codes[chunks.codes], chunks.offsets)
    positions, offsets = select_lists(words.offsets, chunks.codes)
    return Words(words.vocabulary, words.codes[positions], offsets[chunks.offsets])


def split_words_in_batches(texts: pa.StringArray) -> Words:
    """Apply `lower_case_words` in batches to limit working memory. Requires at least one text."""
    parts = [lower_case_words(texts[rows]) for rows in iter_text_chunks(texts)]
    merged = pa.concat_arrays([part.vocabulary for part in parts]).dictionary_encode()
    vocab_offsets = offsets_of([len(part.vocabulary) for part in parts])
    codes = [
        merged.indices.to_numpy()[start + part.codes]
        for start, part in zip(vocab_offsets, parts)
    ]
    lengths = np.concatenate([np.diff(part.offsets) for part in parts])
    return Words(merged.dictionary, np.concatenate(codes), offsets_of(lengths))
