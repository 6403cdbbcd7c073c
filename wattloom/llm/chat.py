"""Format conversations as ChatML for training, with loss mask spans.

Each turn is `<|im_start|>`, the role, a newline, the text, `<|im_end|>` and a newline. Roles and
texts are escaped so that they never contain a marker, and `parse_turns` recovers them losslessly.

No per-turn strings are built. The segment lengths in a batch determine offsets into a single output
buffer, and each segment type is copied into it with one scatter.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import (
    TEXT_CHUNK_BYTES,
    to_string_array,
    get_string_buffers,
    rebatch_by_group,
)
from wattloom.llm.columns import as_text
from wattloom.llm.ragged import slice_by_size, list_sums, offsets_of, ranges
from wattloom.operators.duplicates import flag_duplicates
from wattloom.operators.frames import summarize
from wattloom.operators.joins import lookup
from wattloom.operators.ordering import GroupOrder
from wattloom.operators.ranking import with_positions
from wattloom.sources.workspace import materialize

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"

# In escaped text, every `<\` begins one of these three sequences, and `<|` never occurs.
_TEXT_ESCAPES = (("<\\", "<\\\\"), ("<|", "<\\|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "<\\n"))

_MARKERS = {0: TURN_START, 2: ROLE_END, 4: TURN_END}
_ROLE, _TEXT, _SEGMENTS = 1, 3, 5
_PART_KEYS = ("conversation", "part")
_SPANS_TYPE = "array<struct<start long, end long>>"


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    max_bytes: int = 16 << 20,
    max_turns: int | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return each conversation's id, `part`, `n_turns`, `formatted` text and `loss_spans`.

    Spans are zero-based (start, end) code point offsets covering exactly the texts of `loss_roles`.
    `loss_bytes` holds the same spans as UTF-8 byte offsets, for slicing without a character scan.
    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are kept.
    Null roles and texts are treated as empty, and rows with a null id form one conversation.

    Column values are limited in size, so each row holds the turns that start within `max_bytes`, up
    to `max_turns` if set. Larger conversations are split into rows with ascending `part` numbers,
    which are built by separate tasks. Concatenating the parts gives the full text.
    """
    df = turns.select(F.col(conv_id), F.col(turn), as_text(role), as_text(text))
    df = df.toDF("conversation", "turn", "role", "text")
    parts = _with_part(df, max_bytes, max_turns).repartition(*_PART_KEYS)
    escaped = parts.sortWithinPartitions(
        *_PART_KEYS, F.asc_nulls_last("turn"), "role", "text"
    ).select(
        *_PART_KEYS,
        F.col("role").isin(*loss_roles).alias("has_loss"),
        _replace_each(F.col("role"), _ROLE_ESCAPES).alias("role"),
        _replace_each(F.col("text"), _TEXT_ESCAPES).alias("text"),
    )
    schema = (
        f"conversation {df.dtypes[0][1]}, part long, n_turns long,"
        f" formatted string, loss_spans {_SPANS_TYPE}, loss_bytes {_SPANS_TYPE}"
    )
    return escaped.mapInArrow(_format_batches, schema).withColumnRenamed(
        "conversation", conv_id
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of (role, text) structs."""

    def parse(turn: Column) -> Column:
        role_end = F.instr(turn, ROLE_END)
        role = turn.substr(F.lit(len(TURN_START) + 1), role_end - len(TURN_START) - 1)
        text = turn.substr(role_end + 1, F.length(turn))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    raw_turns = F.split(formatted, rf"\Q{TURN_END}\E")
    return F.transform(F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse)


def extract_loss_texts(formatted: Column, loss_bytes: Column) -> Column:
    """Extract the unescaped texts under the loss mask, in time linear in their length."""

    def slice_spans(data: Column) -> Column:
        return F.transform(
            loss_bytes, lambda span: data.substr(span.start + 1, span.end - span.start)
        )

    # Bind the text as a lambda argument so that it is cast to binary once, not once per span.
    span_bytes = F.transform(F.array(formatted.cast("binary")), slice_spans)[0]
    return F.transform(span_bytes, lambda value: unescape(value.cast("string")))


def unescape(escaped: Column) -> Column:
    """Restore the original value of an escaped role or text."""
    return _replace_each(escaped, [(new, old) for old, new in reversed(_ROLE_ESCAPES)])


def _with_part(df: DataFrame, max_bytes: int, max_turns: int | None) -> DataFrame:
    """Add each turn's `part`. Only turns in oversized conversations need to be numbered."""
    key = ["conversation"]
    marker_bytes = sum(map(len, _MARKERS.values()))
    min_size = -(-max_bytes // (max_turns or max_bytes))
    size_expr = f"greatest({marker_bytes}L + octet_length(role) + octet_length(text), {min_size})"
    oversized = summarize(df, key, size=f"sum({size_expr})").filter(
        F.col("size") > max_bytes
    )
    oversized = materialize(oversized.select(*key), "overlong-conversations")
    unsplit = lookup(df, oversized, key, "left_anti").withColumn(
        "part", F.lit(0).cast("long")
    )
    if oversized.isEmpty():
        return unsplit
    # Wrap the id in a struct to make the key null-safe.
    keyed = lookup(df, oversized, key, "left_semi").withColumn("key", F.struct(*key))
    numbered = flag_duplicates(keyed, ["key"]).selectExpr("*", f"{size_expr} as size")
    numbered = materialize(numbered, "numbered-turns")
    order = GroupOrder.balanced(numbered, ["key"], ["occurrence"])
    positioned = with_positions(numbered, order, "size")
    return unsplit.union(
        positioned.selectExpr(*df.columns, f"position div {max_bytes} as part")
    )


def _replace_each(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, _PART_KEYS):
        sizes = list_sums(pc.binary_length(batch["text"]).to_numpy(), offsets, np.int64)
        for chunk in slice_by_size(sizes, TEXT_CHUNK_BYTES):
            bounds = offsets[chunk.start : chunk.stop + 1]
            yield _assemble_conversations(
                batch[bounds[0] : bounds[-1]], bounds - bounds[0]
            )


def _assemble_conversations(
    turns: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Format the conversations whose turns lie between consecutive `bounds`."""
    contents = {
        _ROLE: to_string_array(turns["role"]),
        _TEXT: to_string_array(turns["text"]),
    }
    compute_offsets = partial(_segment_offsets, contents)
    byte_offsets = compute_offsets(pc.binary_length)
    char_offsets = compute_offsets(pc.utf8_length)

    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    starts = byte_offsets[:-1].reshape(-1, _SEGMENTS)
    for segment, marker in _MARKERS.items():
        output[starts[:, [segment]] + np.arange(len(marker))] = list(marker.encode())
    for segment, strings in contents.items():
        data, offsets = get_string_buffers(strings)
        output[ranges(starts[:, segment], np.diff(offsets))] = data
    offsets_buffer = pa.array(byte_offsets[bounds * _SEGMENTS], pa.int32()).buffers()[1]
    formatted = pa.StringArray.from_buffers(len(bounds) - 1, offsets_buffer, buffer)

    loss_turns = np.flatnonzero(turns["has_loss"].to_numpy(zero_copy_only=False))

    def build_spans(offsets: np.ndarray) -> pa.ListArray:
        conv_starts = np.repeat(offsets[bounds[:-1] * _SEGMENTS], np.diff(bounds))[
            loss_turns
        ]
        endpoints = [
            offsets[loss_turns * _SEGMENTS + i] - conv_starts
            for i in (_TEXT, _TEXT + 1)
        ]
        spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
        return pa.ListArray.from_arrays(
            np.searchsorted(loss_turns, bounds).astype(np.int32), spans
        )

    keys = {name: turns[name].take(bounds[:-1]) for name in _PART_KEYS}
    masks = {
        "loss_spans": build_spans(char_offsets),
        "loss_bytes": build_spans(byte_offsets),
    }
    return pa.record_batch(
        keys | {"n_turns": np.diff(bounds), "formatted": formatted} | masks
    )


def _segment_offsets(contents: dict[int, pa.StringArray], length_of) -> np.ndarray:
    """Return the start offset of every segment of every turn, followed by the final end offset."""
    lengths = np.empty((len(contents[_TEXT]), _SEGMENTS), np.int64)
    for segment, marker in _MARKERS.items():
        lengths[:, segment] = len(marker)
    for segment, strings in contents.items():
        lengths[:, segment] = length_of(strings).to_numpy()
    return offsets_of(lengths.ravel())
