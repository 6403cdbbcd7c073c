"""Tests for the Bloom filter: no false negatives, few false positives, no probe-side shuffle."""

import pytest

from tests.support import LARGE_DATA_CONF, collect_rows, settings
from wattloom.llm.sieve import FILTER_BLOCKS, bloom_semi_join, apply_bloom_filter

ROW_COUNT = 200_000


def make_hashed_rows(spark, step=1):
    columns = "id", "xxhash64(id) as digest", "id + 1 as block", "id + 2 as bitmap"
    return spark.range(0, ROW_COUNT, step).selectExpr(*columns)


@pytest.mark.parametrize("blocks", [1, FILTER_BLOCKS])
def test_semi_join_is_exact_regardless_of_filter_saturation(spark, blocks):
    with settings(spark, LARGE_DATA_CONF):
        result = bloom_semi_join(
            make_hashed_rows(spark), make_hashed_rows(spark, 3), "digest", blocks
        )
        assert result.columns == make_hashed_rows(spark).columns
        assert sorted(result.select("id").toPandas().id) == list(range(0, ROW_COUNT, 3))


def test_false_positive_rate_matches_theoretical_rate(spark):
    # 2,000 keys set 11.5% of one block's bits, so two probes give a 1.3% false positive rate.
    filtered = apply_bloom_filter(
        make_hashed_rows(spark), make_hashed_rows(spark, 100), "digest", blocks=1
    )
    assert filtered.where("id % 100 = 0").count() == ROW_COUNT // 100
    assert filtered.where("id % 100 > 0").count() / ROW_COUNT == pytest.approx(
        0.013, abs=0.003
    )


def test_only_build_side_is_shuffled(spark):
    with settings(spark, LARGE_DATA_CONF):
        filtered = apply_bloom_filter(
            make_hashed_rows(spark), make_hashed_rows(spark, 100), "digest"
        )
        plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_handles_null_keys_duplicates_and_empty_inputs(spark):
    df = spark.sql("select explode(array(null, -1L, -1L, 0L, 5L)) as digest")
    result = bloom_semi_join(df, df.where("not digest <=> 5"), "digest")
    assert sorted(row.digest for row in result.collect()) == [-1, -1, 0]
    assert not collect_rows(bloom_semi_join(df, df.limit(0), "digest"), "digest")
    assert not collect_rows(bloom_semi_join(df.limit(0), df, "digest"), "digest")
