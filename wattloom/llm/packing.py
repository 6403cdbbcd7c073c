"""Best-fit packing of documents into training sequences, with a lower bound to certify the result.

Only documents longer than a sequence are split. The pieces are hashed into partitions of bounded
size, and each partition is packed by best-fit decreasing. Its sequence count is optimal if it equals
the lower bound. Partitions with an optimality gap keep their full sequences, while the pieces of
their underfilled sequences are reshuffled and repacked in an exchange round. An exchange never
increases the sequence count.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.llm.batches import to_binary_array, to_string_array, iter_text_chunks
from wattloom.llm.bins import best_fit_decreasing, lower_bound
from wattloom.llm.columns import as_text, unique_column_name
from wattloom.llm.ragged import offsets_of, parent_indices, ranges
from wattloom.llm.tokenization import Encoder
from wattloom.operators.frames import summarize, union_all
from wattloom.sources.workspace import materialize

PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition_id",
    "partition_sequences",
    "partition_bound",
)

_PLACEMENT_SCHEMA = ", ".join(
    f"{name} long"
    for name in (
        "item",
        "length",
        *PLACEMENT_COLUMNS,
        "sequence_length",
        "full_sequences",
    )
)
_PARTITION_IDS_PER_EXCHANGE = 1 << 32


def tokenize_and_split(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into pieces of `capacity` tokens.

    The first piece holds the remainder. Returns the document id, `piece` (zero-based), `start`
    (token offset in the document), `length` and `ids` (little-endian unsigned 32-bit). A null or
    empty text yields only `end_id`. Every row is a document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for rows in iter_text_chunks(texts):
                token_ids, offsets = encoder.encode(to_string_array(texts[rows]))
                token_ids = np.insert(token_ids, offsets[1:], end_id)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = parent_indices(piece_counts)
                pieces = ranges(0, piece_counts)
                ends = (
                    doc_lengths[doc_indices]
                    - (piece_counts[doc_indices] - 1 - pieces) * capacity
                )
                lengths = np.minimum(ends, capacity)
                metadata = (
                    doc_ids[rows].take(doc_indices),
                    pieces.astype(np.int32),
                    ends - lengths,
                    lengths,
                )
                token_bytes = to_binary_array(token_ids, offsets_of(lengths))
                yield pa.record_batch([*metadata, token_bytes], names=schema.names)

    inputs = docs.select(doc_id, as_text(text).alias("text"))
    fields = StructType.fromDDL("piece int, start long, length long, ids binary").fields
    schema = StructType([inputs.schema[0], *fields])
    return inputs.mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 20_000,
    max_exchanges: int | None = None,
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` within it.

    Also adds the optimality certificate for the row's `partition_id`: `partition_sequences` is the
    number of sequences used, and `partition_bound` is a lower bound for any packing of the same
    pieces. A piece that fills a whole sequence has no partition and is not shuffled. Duplicate rows
    are packed separately. A row whose length is null, negative or above `capacity` is kept, with
    nulls in all added columns.

    Exchanges stop when fewer than two partitions have an optimality gap, when an exchange saves no
    sequences, or after `max_exchanges` if given. Every piece is placed in any case. Exchanges
    shuffle only lengths, not token data.
    """
    item_col = unique_column_name(pieces, "item")
    indexed = pieces.drop(*PLACEMENT_COLUMNS).withColumn(
        item_col, F.monotonically_increasing_id()
    )
    materialized = materialize(indexed, "pieces")

    is_short = F.coalesce(F.col("length").between(0, capacity - 1), F.lit(False))
    is_full = F.col("length") == capacity
    passthrough = materialized.filter(~is_short).withColumns(
        {
            "sequence_id": F.when(is_full, F.col(item_col)),
            "offset": F.when(is_full, 0).cast("long"),
        }
    )
    short_pieces = materialized.filter(is_short)
    lengths = short_pieces.select(
        F.col(item_col).alias("item"), F.col("length").cast("long")
    )
    placements = _assign_to_sequences(
        lengths, capacity, partition_pieces, max_exchanges
    )
    packed = short_pieces.join(
        placements.select(F.col("item").alias(item_col), *PLACEMENT_COLUMNS), item_col
    )
    return union_all([packed, passthrough]).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its concatenated `ids` and its pieces' `offsets`."""
    sorted_pieces = "array_sort(collect_list(struct(offset, ids)))"
    placed = packed.filter("sequence_id is not null")
    return summarize(placed, ["sequence_id"], parts=sorted_pieces).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)) as ids",
        "parts.offset as offsets",
    )


def _assign_to_sequences(
    items: DataFrame, capacity: int, partition_pieces: int, max_exchanges: int | None
) -> DataFrame:
    def pack(partition: pa.Table) -> pa.Table:
        return _pack_partition(partition, capacity)

    has_gap = F.col("partition_sequences") > F.col("partition_bound")
    needs_repack = has_gap & (F.col("sequence_length") < capacity)
    is_first_piece = F.col("item") == F.col("sequence_id")
    retained_count = F.when(has_gap, F.col("full_sequences")).otherwise(
        F.col("partition_sequences")
    )

    pending = items.withColumn("sequence_id", F.col("item"))
    finalized = []
    pending_pieces = pending_sequences = pending.count()
    for exchange in count():
        # Partition by sequence to keep each intact, so a partition can fall back on its input packing.
        num_partitions = max(1, -(-pending_pieces // partition_pieces))
        partition_index = F.pmod(
            F.xxhash64("sequence_id", F.lit(exchange)), F.lit(num_partitions)
        )
        assigned = pending.select("item", "length", "sequence_id").withColumn(
            "partition_id", partition_index + exchange * _PARTITION_IDS_PER_EXCHANGE
        )
        placed = materialize(
            assigned.groupBy("partition_id").applyInArrow(pack, _PLACEMENT_SCHEMA),
            "placed",
        )
        if num_partitions == 1 or exchange == max_exchanges:
            break
        num_sequences, num_gap_partitions, pieces_left, sequences_left = placed.agg(
            F.count_if(is_first_piece),
            F.count_distinct(F.when(has_gap, F.col("partition_id"))),
            F.count_if(needs_repack),
            F.count_if(needs_repack & is_first_piece),
        ).first()
        if num_gap_partitions < 2 or num_sequences == pending_sequences:
            break
        certificate = dict.fromkeys(
            ("partition_sequences", "partition_bound"), retained_count
        )
        finalized.append(placed.filter(~needs_repack).withColumns(certificate))
        pending = placed.filter(needs_repack)
        pending_pieces = pieces_left
        pending_sequences = sequences_left
    return union_all([*finalized, placed])


def _pack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    partition = partition.sort_by("item")
    items = partition["item"].to_numpy()
    lengths = partition["length"].to_numpy()
    input_bins = np.unique(partition["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(best_fit_decreasing(lengths, capacity), input_bins, key=np.max)

    order = np.argsort(bins, kind="stable")
    items = items[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_offsets = offsets_of(np.bincount(bins))
    token_offsets = offsets_of(lengths)
    sequence_lengths = np.diff(token_offsets[bin_offsets])
    columns = {
        "item": items,
        "length": lengths,
        "sequence_id": items[bin_offsets[bins]],
        "offset": token_offsets[:-1] - token_offsets[bin_offsets[bins]],
        "partition_id": partition["partition_id"],
        "partition_sequences": np.full(len(items), len(sequence_lengths)),
        "partition_bound": np.full(len(items), max(1, lower_bound(lengths, capacity))),
        "sequence_length": sequence_lengths[bins],
        "full_sequences": np.full(len(items), (sequence_lengths == capacity).sum()),
    }
    return pa.table(columns)
