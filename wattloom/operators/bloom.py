"""A bounded-size Bloom filter for pruning rows before a shuffle join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each block is a Spark bitmap of 2^15 bits. All blocks fit in 8 MiB, including row headers.
FILTER_BLOCKS = 1920
_POSITION_BITS = 15
_NUM_HASHES = 2


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `probe_df` into possible matches and definite non-matches with `build_df` on `keys`.

    Matching is null-safe. The keys must have the same types on both sides.
    """
    hashed_probe, hashed_build = (
        side.withColumn("_key_hash", F.xxhash64(*keys)) for side in (probe_df, build_df)
    )
    join_args = _build_bloom_probe(hashed_build, "_key_hash", FILTER_BLOCKS)
    return tuple(
        hashed_probe.join(*join_args, how).drop("_key_hash")
        for how in ("left_semi", "left_anti")
    )


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str, blocks: int = FILTER_BLOCKS
) -> DataFrame:
    """Keep rows whose `key` is in `build_df`, plus false positives, without shuffling `probe_df`."""
    return probe_df.join(*_build_bloom_probe(build_df, key, blocks), "left_semi")


def _build_bloom_probe(
    build_df: DataFrame, key: str, blocks: int
) -> tuple[DataFrame, list[Column]]:
    """Return a broadcast Bloom filter of the `build_df` keys and the join conditions to probe it."""
    block_col = f"{key}_block"
    bitmap_col = f"{key}_bitmap"
    block_index = F.shiftrightunsigned(key, _NUM_HASHES * _POSITION_BITS) % blocks
    positions = [
        F.shiftrightunsigned(key, hash_index * _POSITION_BITS).bitwiseAND(
            2**_POSITION_BITS - 1
        )
        for hash_index in range(_NUM_HASHES)
    ]
    # Repartition by block first, since partial aggregation would build a full filter in every task.
    bitmaps = (
        build_df.filter(F.col(key).isNotNull())
        .select(block_index.alias(block_col), F.array(*positions).alias("positions"))
        .repartition(block_col)
        .select(block_col, F.explode("positions").alias("position"))
        .groupBy(block_col)
        .agg(F.bitmap_construct_agg("position").alias("bytes"))
        .select(block_col, _words(F.col("bytes")).alias(bitmap_col))
    )
    conditions = [
        block_index == bitmaps[block_col],
        *(_is_bit_set(bitmaps[bitmap_col], p) for p in positions),
    ]
    return F.broadcast(bitmaps), conditions


def _words(bitmap: Column) -> Column:
    """Convert a bitmap to big-endian longs, as probes read arrays in place but copy binary values."""
    offsets = F.sequence(F.lit(1), F.octet_length(bitmap), F.lit(8))
    return F.transform(
        offsets,
        lambda offset: F.conv(F.hex(bitmap.substr(offset, F.lit(8))), 16, -10).cast(
            "long"
        ),
    )


def _is_bit_set(words: Column, position: Column) -> Column:
    word_index = F.shiftright(position, 6).cast("int")
    byte_index = F.shiftright(position, 3) % 8
    return (
        F.getbit(words[word_index], (8 * (7 - byte_index) + position % 8).cast("int"))
        == 1
    )
