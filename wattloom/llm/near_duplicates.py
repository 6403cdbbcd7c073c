"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Reduce each text to a signature and a digest of its shingle set, and deduplicate identical sets.
2. Index each signature chunk under every error mask. Any two signatures within the distance limit
   are guaranteed to share a bucket, where their full Hamming distance is computed.
3. Group sets connected by close signatures into candidate clusters. Fetch only their texts, and
   verify the links on the full shingle sets. Pages built from one template are similar without
   being duplicates; they are pruned individually, based on the shingles unique to each.

Steps 2 and 3 return components, never pairs, and neither needs a bucket to fit into one task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import to_string_array, iter_text_chunks, with_text_columns
from wattloom.llm.columns import as_text, unique_column_name
from wattloom.llm.linking import PairPredicate, linked_components
from wattloom.llm.minhash import (
    NUM_CHUNKS,
    distance_limit,
    hamming_distances,
    error_masks,
    shingle_sets,
    compute_signatures,
)
from wattloom.llm.ragged import list_sums, parent_indices, select_lists
from wattloom.llm.sieve import apply_bloom_filter
from wattloom.operators.frames import summarize
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialize

# Minimum weight per member, so that a block is bounded in member count as well as in bytes.
MIN_MEMBER_BYTES = 1024


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for linking texts whose shingle sets have at least `min_percent` Jaccard similarity.

    The signature distance limit is chosen so that a pair at exactly that similarity exceeds it with
    probability at most `miss_rate`; more similar pairs are missed far less often. A task compares
    two blocks of about `block_bytes` at a time. The block size does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 5e-6
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance, in symbols, between the signatures of linked texts."""
        return distance_limit(self.min_percent / 100, self.miss_rate)


def near_duplicate_groups(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer id, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that
    is the row's own id. A row with a null id, a null text or no words is never linked. Duplicate
    rows get the same result. An id that has several texts can connect the groups of those texts.
    """
    groups = _assign_groups(docs, settings, doc_id, text)
    return groups.select(
        F.col("id").alias(doc_id), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as `kept`, deduplicated by id and text."""
    groups = _assign_groups(docs, settings, doc_id, text)
    duplicates = summarize(groups, ["id", "text_hash", "kept"], copies="count(*)")
    duplicates = materialize(duplicates.filter("not kept or copies > 1"), "verdicts")
    id_key = unique_column_name(docs, "loser")
    text_key = unique_column_name(docs, "text_hash")
    join_condition = F.col(doc_id).eqNullSafe(F.col(id_key))
    join_condition &= F.xxhash64(as_text(text)) == F.col(text_key)

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(
            keys.select("id", "text_hash").toDF(id_key, text_key), join_condition, how
        )

    unique_docs = join_docs(duplicates, "left_anti")
    exact_duplicates = duplicates.filter("kept")
    if exact_duplicates.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_docs(exact_duplicates, "left_semi").dropDuplicates([doc_id, text])
    )


def _assign_groups(
    docs: DataFrame, settings: NearDuplicateSettings, doc_id: str, text: str
) -> DataFrame:
    texts = docs.select(F.col(doc_id).cast("long"), as_text(text)).toDF("id", "text")
    weighted_texts = texts.withColumns(
        {
            "text_hash": F.xxhash64("text"),
            "weight": F.greatest(F.octet_length("text"), F.lit(MIN_MEMBER_BYTES)).cast(
                "long"
            ),
        }
    )
    schema = "n_shingles long, digest binary, signature array<long>"
    sketches = with_text_columns(
        weighted_texts, ["text"], schema, partial(_compute_sketches, settings)
    )
    sketches = materialize(sketches.drop("text"), "sketches")
    sets = summarize(
        sketches.filter("id is not null and n_shingles > 0"),
        ["digest"],
        first="min(struct(id, text_hash, weight, signature))",
    )
    sets = materialize(sets.select("digest", "first.*"), "shingle-sets")

    make_predicate = partial(_make_hamming_predicate, settings.max_distance)
    clusters = linked_components(
        _build_candidate_buckets(sets, settings), make_predicate, settings.block_bytes
    )
    candidates = _with_texts(clusters, sets, weighted_texts, settings)
    roots = linked_components(
        candidates, partial(_make_jaccard_predicate, settings), settings.block_bytes
    )

    digest_roots = lookup(sets, roots, ["id"]).select(
        "digest", F.coalesce("root", "id").alias("root")
    )
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    groups = lookup(sketches, digest_roots, ["digest"]).withColumn(
        "component_id", component_id
    )
    return groups.withColumn("kept", F.expr("id <=> component_id"))


def _compute_sketches(settings: NearDuplicateSettings, texts: pa.StringArray) -> tuple:
    shingles, offsets = shingle_sets(texts, settings.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    return np.diff(offsets), digests, list(compute_signatures(shingles, offsets))


def _build_candidate_buckets(
    sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the members of every index bucket that has more than one member.

    Near duplicates collide in dozens of buckets, so buckets are deduplicated by a hash of their ids.
    """
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in error_masks(settings.max_distance))
    )
    # Repartition first: the index has far more rows than its input, which Spark's task sizing misses.
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        sets.repartition(num_partitions, "id")
        .select("id", F.posexplode("signature").alias("position", "chunk"))
        .withColumn("mask", F.explode(masks))
        .selectExpr("id", "xxhash64(position, mask, chunk & mask) as bucket")
    )
    buckets = summarize(
        entries, ["bucket"], group_size="count(*)", group="bit_xor(xxhash64(id))"
    )
    buckets = materialize(buckets.filter("group_size > 1"), "shared-buckets")
    members = lookup(
        apply_bloom_filter(entries, buckets, "bucket"), buckets, ["bucket"], "inner"
    )
    members = members.select("group", "group_size", "id").distinct()
    return lookup(members, sets.select("id", "signature"), ["id"], "inner").selectExpr(
        "*",
        f"{MIN_MEMBER_BYTES}L as weight",
        f"{MIN_MEMBER_BYTES} * group_size as group_weight",
    )


def _with_texts(
    clusters: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return the cluster members that may have a match, each with its signature and text."""
    roots = clusters.selectExpr("root as id", "root").distinct()
    members = clusters.union(roots).withColumnRenamed("root", "group").join(sets, "id")
    members = lookup(members.drop("digest"), _compute_group_sizes(members), ["group"])
    members = materialize(members, "neighbourhoods")
    join_keys = ["id", "text_hash"]
    candidates = lookup(
        texts.select(*join_keys, "text"), members, join_keys, "inner"
    ).distinct()
    is_large = F.col("group_weight") > settings.block_bytes
    if members.filter(is_large).isEmpty():
        return candidates
    candidates = materialize(candidates, "suspects")
    unmatchable_ids = _find_unmatchable_ids(candidates.filter(is_large), settings)
    remaining = lookup(
        candidates.drop("group_size", "group_weight"),
        unmatchable_ids,
        ["id"],
        "left_anti",
    )
    return lookup(
        remaining, materialize(_compute_group_sizes(remaining), "sizes"), ["group"]
    )


def _compute_group_sizes(members: DataFrame) -> DataFrame:
    return summarize(
        members, ["group"], group_size="count(*)", group_weight="sum(weight)"
    )


def _find_unmatchable_ids(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return ids that cannot match because too many of their shingles are unique within the group.

    The Jaccard upper bound assumes a match with all their other shingles and the group's minimum
    number of unique shingles.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_chunks(batch["text"]):
                texts = to_string_array(batch["text"][rows])
                shingles, offsets = shingle_sets(texts, settings.shingle_words)
                sets = (
                    batch[rows]
                    .drop_columns("text")
                    .append_column("size", np.diff(offsets))
                )
                exploded = sets.take(parent_indices(np.diff(offsets)))
                yield exploded.append_column("shingle", shingles.view(np.int64))

    schema = "group long, id long, size long, shingle long"
    postings = members.select("group", "id", "text").mapInArrow(
        explode_shingles, schema
    )
    frequencies = summarize(
        postings, ["group", "shingle"], n="count(*)", id="min(id)", size="min(size)"
    )
    counts = summarize(
        frequencies.filter("n = 1"), ["group", "id", "size"], own="count(*)"
    )
    counts = materialize(
        lookup(members.select("group", "id"), counts, ["group", "id"]), "own"
    )
    min_counts = summarize(counts, ["group"], fewest="min(nvl(own, 0))")
    below_threshold = f"100 * (size - own) < {settings.min_percent} * (size + fewest)"
    return materialize(
        lookup(counts, min_counts, ["group"]).filter(below_threshold).select("id"),
        "loners",
    )


def _make_hamming_predicate(max_distance: int, rows: pa.RecordBatch) -> PairPredicate:
    chunks = rows["signature"].flatten().to_numpy().reshape(-1, NUM_CHUNKS)
    return (
        lambda left, right: hamming_distances(chunks[left], chunks[right])
        <= max_distance
    )


def _make_jaccard_predicate(
    settings: NearDuplicateSettings, rows: pa.RecordBatch
) -> PairPredicate:
    is_within_distance = _make_hamming_predicate(settings.max_distance, rows)
    shingles, offsets = shingle_sets(
        to_string_array(rows["text"]), settings.shingle_words
    )
    distinct_shingles, shingles = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    in_left_set = np.zeros(len(distinct_shingles), bool)
    shared_counts = list_sums(np.bincount(shingles)[shingles] > 1, offsets, np.int64)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(shared_counts[left], shared_counts[right])
        is_match = 100 * max_overlap >= settings.min_percent * (
            sizes[left] + sizes[right] - max_overlap
        )
        is_match[is_match] = is_within_distance(left[is_match], right[is_match])
        candidates = np.flatnonzero(is_match)
        for pairs in np.split(
            candidates, np.flatnonzero(np.diff(left[candidates])) + 1
        ):
            if len(pairs):
                left_row = left[pairs[0]]
                right_rows = right[pairs]
                left_shingles = shingles[offsets[left_row] : offsets[left_row + 1]]
                positions, bounds = select_lists(offsets, right_rows)
                in_left_set[left_shingles] = True
                intersection = list_sums(
                    in_left_set[shingles[positions]], bounds, np.int64
                )
                in_left_set[left_shingles] = False
                union = sizes[left_row] + sizes[right_rows] - intersection
                is_match[pairs] = 100 * intersection >= settings.min_percent * union
        return is_match

    return is_similar
