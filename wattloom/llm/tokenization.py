"""Encoding many texts with a tokenizer file of the `tokenizers` library."""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattloom.llm.batches import get_string_buffers
from wattloom.llm.ragged import list_sums, offsets_of, select_lists
from wattloom.llm.words import Words, split_at_bounds

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 160
_CHUNKS_PER_CALL = 64

# The first bytes of the white space characters above U+007F.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_NON_WHITESPACE_TABLE = bytes(
    byte > 32 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)
)
_ASCII_LETTER_TABLE = bytes(byte < 128 and chr(byte).isalpha() for byte in range(256))


class Encoder:
    """Gives exactly the ids that the tokenizer gives each whole text, adding no special tokens.

    The string of a special token inside a text becomes that token, as it does in the tokenizer.
    With `literal_specials` it is ordinary text, so that no document can smuggle one in.

    A byte-level BPE never merges across the cuts of its split pattern, so its texts are cut into
    word-like chunks there, and each distinct chunk is encoded once per task. Texts with special
    tokens, and other kinds of tokenizer, are left whole.

    `path` defaults to `byte_bpe_50k.json` in the folder TOKENIZER_DIR. The file is read once, and
    its content travels with the tasks.
    """

    def __init__(self, path: str | None = None, literal_specials: bool = False):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        definition = json.loads(self._definition)
        self._literal_specials = literal_specials
        self._splits_at_words = _is_plain_byte_bpe(definition)
        specials = [] if literal_specials else definition.get("added_tokens", [])
        self._special_pattern = "|".join(
            re.escape(token["content"]) for token in specials
        )
        self._loaded: tuple[Tokenizer, np.ndarray] | None = None
        self._cache: dict[bytes, bytes] = {}
        self._cache_room = _CACHE_BYTES

    def __getstate__(self) -> dict:
        return vars(self) | {"_loaded": None, "_cache": {}, "_cache_room": _CACHE_BYTES}

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back, and each text's offsets in them."""
        chunks, ids, offsets = self._encode_chunks(texts)
        positions, offsets = select_lists(offsets, chunks.codes)
        return ids[positions], offsets[chunks.offsets]

    def lengths(self, texts: pa.StringArray) -> np.ndarray:
        """The number of ids of each text."""
        chunks, _, offsets = self._encode_chunks(texts)
        return list_sums(np.diff(offsets)[chunks.codes], chunks.offsets)

    def _encode_chunks(
        self, texts: pa.StringArray
    ) -> tuple[Words, np.ndarray, np.ndarray]:
        if not self._splits_at_words:
            whole = Words(texts, np.arange(len(texts)), np.arange(len(texts) + 1))
            return whole, *self._tokenize(texts.to_pylist())

        uncut = self._with_specials(texts)
        chunks = _split_into_chunks(texts, uncut)
        keys = chunks.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._cache.get, keys), object, len(keys))
        for text in self._with_specials(chunks.vocabulary) if len(uncut) else ():
            encoded[text] = self._tokenize([keys[text].decode()])[0].tobytes()
        missing = np.flatnonzero(np.equal(encoded, None))
        if len(missing):
            new = chunks.vocabulary.take(missing)
            encoded[missing] = np.fromiter(self._encode_new(new), object, len(new))
            # Frequent chunks are met first, so a full cache simply stays as it is.
            if (
                size := _CACHE_ENTRY_BYTES * len(new) + 3 * new.nbytes
            ) <= self._cache_room:
                self._cache.update(zip(keys[missing], encoded[missing]))
                self._cache_room -= size
        sizes = np.fromiter(map(len, encoded), np.int64, len(keys)) // TOKEN_ID.itemsize
        return chunks, np.frombuffer(b"".join(encoded), TOKEN_ID), offsets_of(sizes)

    def _with_specials(self, texts: pa.StringArray) -> np.ndarray:
        if not self._special_pattern:
            return np.zeros(0, np.intp)
        return np.flatnonzero(pc.match_substring_regex(texts, self._special_pattern))

    def _encode_new(self, chunks: pa.StringArray) -> list[bytes]:
        """Chunks that start a word can follow any other, so that dozens share one call."""
        data, bounds = get_string_buffers(chunks)
        opens_call = ~_word_starts(data, bounds)[bounds[:-1]]
        opens_call[::_CHUNKS_PER_CALL] = True
        calls = _split_bytes(
            data.tobytes(), np.append(bounds[:-1][opens_call], len(data))
        )
        ids, _ = self._tokenize([call.decode() for call in calls])
        token_starts = offsets_of(self._tokenizer()[1][ids])
        return _split_bytes(
            ids.tobytes(), np.searchsorted(token_starts, bounds) * TOKEN_ID.itemsize
        )

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for encoding in self._tokenizer()[0].encode_batch_fast(
            texts, add_special_tokens=False
        ):
            ids += encoding.ids
            offsets.append(len(ids))
        return np.array(ids, TOKEN_ID), np.array(offsets)

    def _tokenizer(self) -> tuple[Tokenizer, np.ndarray]:
        """The tokenizer, and the length of each of its tokens."""
        if self._loaded is None:
            # A task has one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(self._definition)
            tokenizer.encode_special_tokens = self._literal_specials
            tokenizer.no_truncation()
            tokenizer.no_padding()
            vocabulary = tokenizer.get_vocab()
            sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            sizes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._loaded = tokenizer, sizes
        return self._loaded


def _is_plain_byte_bpe(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    extras = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(model.get(extra) for extra in extras)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _split_into_chunks(texts: pa.StringArray, uncut: np.ndarray) -> Words:
    """Cut before the space that leads a word, and where ASCII letters meet other ASCII."""
    data, offsets = get_string_buffers(texts)
    cuts = _word_starts(data, offsets)
    letters = _classify_bytes(data, _ASCII_LETTER_TABLE)
    cuts[1:-1] |= letters[:-1] & ~letters[1:] & (data[1:] < 128)
    for text in uncut:
        cuts[offsets[text] : offsets[text + 1]] = False
    cuts[offsets] = True
    bounds = np.flatnonzero(cuts)
    return split_at_bounds(data, bounds, np.searchsorted(bounds, offsets))


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks each space that is followed, in its own string, by something other than white space."""
    follows = np.append(_classify_bytes(data, _NON_WHITESPACE_TABLE), False)
    follows[offsets] = False
    return np.append((data == ord(" ")) & follows[1:], False)


def _classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def _split_bytes(data: bytes, bounds: np.ndarray) -> list[bytes]:
    return [
        data[start:stop] for start, stop in zip(bounds.tolist(), bounds[1:].tolist())
    ]
