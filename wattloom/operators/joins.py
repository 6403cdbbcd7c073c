"""Equi-joins that handle skewed keys.

None of these force a broadcast. Spark broadcasts a side only if its size is below the session's
threshold, and shuffles both sides otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.sql import quote_identifier

MEMBERS_PER_SALT = 16
SALTS_PER_TASK = 4
MAX_SALTS = 1024


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a lookup table with one row per key, using null-safe equality.

    AQE splits a skewed partition only if no other operator shares the join's partitioning. A plain
    join would share it with an aggregation that produced `table`, or with a downstream window on
    more keys, leaving the hot key in one task throughout. A null-safe join partitions by derived
    expressions, which no other operator can reuse.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " and ".join(
        f"{quote_identifier(a)} <=> {quote_identifier(b)}"
        for a, b in key_aliases.items()
    )
    joined = facts.join(
        table.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def semi_join(facts: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the facts whose keys are in `other_df`. If it has few keys, `facts` is not shuffled."""
    return lookup(facts, other_df.select(*keys).distinct(), keys, "left_semi")


def salted_join(
    members: DataFrame, shared: DataFrame, key: str, member_id_col: str
) -> DataFrame:
    """Join each key's `shared` rows to all of its members, such as a site's buildings.

    The output is far larger than either input, which Spark cannot estimate. Salting the join key
    distributes its members across many tasks, whichever side Spark chooses to stream. The salt
    count scales with each key's member count, so shared rows for small keys are not replicated.
    """
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    required_salts = F.ceil(F.count("*") / MEMBERS_PER_SALT)
    salt_limit = F.lit(min(SALTS_PER_TASK * parallelism, MAX_SALTS))
    salt_counts = members.groupBy(key).agg(
        F.least(required_salts, salt_limit).cast("int").alias("_salts")
    )
    salt = F.pmod(F.hash(member_id_col), "_salts")
    all_salts = F.expr("sequence(0, _salts - 1)")
    salted = lookup(members, salt_counts, [key], "inner").withColumn("_salt", salt)
    replicated = lookup(shared, salt_counts, [key], "inner").withColumn(
        "_salt", F.explode(all_salts)
    )
    join_keys = [key, "_salt"]
    left, right = (
        side.drop("_salts").repartition(parallelism, *join_keys)
        for side in (salted, replicated)
    )
    return left.join(right, join_keys).drop("_salt")
