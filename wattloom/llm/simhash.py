"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

1. Hash each text to 64 bits without a shuffle, then deduplicate the fingerprints.
2. Bucket each fingerprint by its Golay keys. Close fingerprints always share at least one key.
3. Verify candidates in each bucket by Hamming distance. Tasks emit components rather than pairs.

Skewed buckets are detected by sampling and split into tiles instead of going to a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wattloom.llm import golay
from wattloom.llm.batches import get_string_buffers, rebatch_by_group, with_text_columns
from wattloom.llm.components import EDGES_SCHEMA, connected_components, merge_roots
from wattloom.llm.linking import PairPredicate, linked_components
from wattloom.llm.ragged import list_sums, offsets_of, ranges
from wattloom.llm.words import split_at_whitespace
from wattloom.operators.frames import summarize
from wattloom.operators.joins import lookup
from wattloom.operators.ordering import shuffle_partition_count
from wattloom.sources.workspace import materialize

_SHINGLE_BATCH_SIZE = 1 << 16
_SAMPLED_MEMBERS = 16


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for linking texts whose fingerprints differ in at most `max_distance` bits.

    Buckets with roughly `crowded_members` or more rows are treated as skewed and searched in tiles
    of one or two blocks of `block_members` rows. Fine-grained keys are used above `fine_above`
    distinct fingerprints. These three settings affect only performance, not the result.
    """

    shingle_words: int = 5
    max_distance: int = golay.MAX_DISTANCE
    seed: int = 42
    crowded_members: int = 512
    block_members: int = 4096
    fine_above: int = 50_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance <= golay.MAX_DISTANCE:
            raise ValueError(
                "shingle_words must be positive, and max_distance from 0 to 4"
            )


def with_simhash(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Add `simhash`, the bitwise strict majority of the XXH64 hashes of the text's shingles.

    Text is ASCII-lowercased and split on ASCII whitespace, and repeated shingles count each time.
    A text shorter than one shingle is a single shingle. Null texts and texts with no words get 0.
    """
    return with_text_columns(
        docs, [text_col], "simhash long", partial(_compute_fingerprints, settings)
    )


def as_hex(simhash: Column | str) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(simhash), 16, "0"))


def simhash_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near duplicates and return each row's integer id, `simhash`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and `kept` marks rows with that
    id. Texts with no words are linked like any others. Rows with a null id are never linked and
    always kept. Duplicate rows get the same result. An id with several texts can merge their groups.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col)).toDF("id", "text")
    fingerprints = materialize(with_simhash(texts, settings).drop("text"), "simhashes")
    return fingerprint_groups(fingerprints, settings).withColumnRenamed("id", id_col)


def fingerprint_groups(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Like `simhash_groups`, for a materialized (`id`, `simhash`) table, e.g. of several crawls."""
    distinct = summarize(
        fingerprints.filter("id is not null"), ["simhash"], id="min(id)"
    )
    distinct = materialize(distinct, "distinct-simhashes")
    roots = connected_components(_build_edges(distinct, settings))
    components = lookup(distinct, roots, ["id"]).selectExpr(
        "simhash", "nvl(root, id) as root"
    )
    return lookup(fingerprints, components, ["simhash"]).selectExpr(
        "id",
        "simhash",
        "if(id is null, null, root) as component_id",
        "id <=> component_id as kept",
    )


def _compute_fingerprints(
    settings: SimHashSettings, texts: pa.StringArray
) -> list[np.ndarray]:
    # Append one space to every word so that each shingle is a contiguous byte slice.
    words = split_at_whitespace(pc.ascii_lower(texts))
    padded_words = pc.binary_join_element_wise(words.vocabulary, "", " ").take(
        words.codes
    )
    data, byte_offsets = get_string_buffers(padded_words)
    data, word_counts = data.tobytes(), np.diff(words.offsets)
    shingle_sizes = np.minimum(word_counts, settings.shingle_words)
    shingle_counts = word_counts - np.maximum(shingle_sizes - 1, 0)
    first_words = ranges(words.offsets[:-1], shingle_counts)
    starts = byte_offsets[first_words]
    ends = byte_offsets[first_words + np.repeat(shingle_sizes, shingle_counts)] - 1

    hashes = np.empty(len(first_words), "<u8")
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            data[a:b] for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes[batch] = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(settings.seed)), np.uint64
        )

    offsets = offsets_of(shingle_counts)
    fingerprint_bytes = np.zeros((len(texts), 8), np.uint8)
    for byte, column in enumerate(
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            votes = list_sums(column >> bit & 1, offsets, np.int64)
            fingerprint_bytes[2 * votes > shingle_counts, byte] |= 1 << bit
    return [fingerprint_bytes.view("<i8").ravel()]


def _build_edges(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build edges with the same connected components as the graph of all close fingerprint pairs."""
    use_fine_keys = fingerprints.count() > settings.fine_above
    sample_modulus = max(1, settings.crowded_members // _SAMPLED_MEMBERS)
    sample = _assign_buckets(
        fingerprints.filter(F.pmod(F.xxhash64("simhash"), F.lit(sample_modulus)) == 0),
        use_fine_keys,
    )
    skewed_keys = summarize(sample, ["group"], members=f"count(*) * {sample_modulus}")
    skewed_keys = materialize(
        skewed_keys.filter(F.col("members") >= settings.crowded_members), "crowded"
    )

    # Repartition first: a fingerprint is only a few bytes but expands to dozens of bucket rows.
    bucketed = _assign_buckets(
        fingerprints.repartition(
            shuffle_partition_count(fingerprints.sparkSession), "simhash"
        ),
        use_fine_keys,
    )
    unskewed_rows = lookup(bucketed, skewed_keys, ["group"], "left_anti")
    sorted_rows = unskewed_rows.repartition("group").sortWithinPartitions("group")
    edges = sorted_rows.mapInArrow(
        partial(_link_within_buckets, settings.max_distance), EDGES_SCHEMA
    )
    if skewed_keys.isEmpty():
        return edges
    skewed_rows = materialize(
        lookup(bucketed, skewed_keys, ["group"], "left_semi"), "crowded-members"
    )
    sizes = materialize(
        summarize(skewed_rows, ["group"], group_size="count(*)"), "crowded-sizes"
    )
    with_sizes = lookup(skewed_rows, sizes, ["group"], "inner")
    with_sizes = with_sizes.selectExpr(
        "*", "1L as weight", "group_size as group_weight"
    )
    make_predicate = partial(_make_hamming_predicate, settings.max_distance)
    return edges.union(
        linked_components(with_sizes, make_predicate, settings.block_members)
    )


def _assign_buckets(fingerprints: DataFrame, use_fine_keys: bool) -> DataFrame:
    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, keys = golay.fuzzy_keys(
                batch["simhash"].to_numpy(), use_fine_keys
            )
            yield batch.take(row_indices).append_column("group", pa.array(keys))

    schema = "id long, simhash long, group long"
    return fingerprints.select("id", "simhash").mapInArrow(explode_keys, schema)


def _make_hamming_predicate(max_distance: int, rows: pa.RecordBatch) -> PairPredicate:
    hashes = rows["simhash"].to_numpy().view(np.uint64)
    return (
        lambda left, right: np.bitwise_count(hashes[left] ^ hashes[right])
        <= max_distance
    )


def _link_within_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link close pairs in each bucket, comparing rows 1, 2, ... apart, vectorized across buckets."""
    for batch, offsets in rebatch_by_group(batches, ["group"]):
        is_close = _make_hamming_predicate(max_distance, batch)
        ids, nodes = np.unique(batch["id"].to_numpy(), return_inverse=True)
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        roots = np.arange(len(ids))
        rows, gap = np.arange(batch.num_rows), 1
        while len(rows := rows[rows + gap < bucket_ends[rows]]):
            matched = rows[is_close(rows, rows + gap)]
            roots = merge_roots(roots, nodes[np.stack([matched, matched + gap])])
            gap += 1
        non_root = ids != ids[roots]
        yield pa.record_batch({"id": ids[non_root], "root": ids[roots][non_root]})
