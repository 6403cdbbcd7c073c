"""Test that stored readings with no matching update are scanned but not shuffled."""

from tests.support import assert_same_rows, timestamp_at, collect_rows, settings, table
from wattloom.jobs.corrections import CurrentReadings
from wattloom.operators.bloom import split_by_bloom_filter
from wattloom.plans import corrections
from wattloom.sources import stored


def test_bloom_filter_split_preserves_all_rows_and_matches_null_keys(spark):
    df = spark.range(600).selectExpr(
        "nullif(id div 6, 1) as a", "nullif(id % 3, 0) as b"
    )
    keys_df = df.filter("a is null or a = 7")
    candidates, unmatched = map(
        collect_rows, split_by_bloom_filter(df, keys_df, ["a", "b"])
    )
    assert set(collect_rows(keys_df)).isdisjoint(unmatched) and len(candidates) < 20
    assert_same_rows(candidates + unmatched, collect_rows(df))


def test_merge_on_read_skips_join_for_readings_without_updates(
    spark, tmp_path, monkeypatch
):
    readings_df = spark.range(300).selectExpr(
        "id as building_id",
        "0 as meter",
        "timestamp_ntz '2016-01-01' as ts",
        "1D as meter_reading",
    )
    updates_df = readings_df.filter("building_id < 5").selectExpr(
        "*", "ts received_at", "1L update_id"
    )
    current = CurrentReadings(spark, str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        current.start_from(readings_df)
        current.merge(updates_df)
        join_inputs, lookup = [], stored.lookup
        monkeypatch.setattr(
            stored, "lookup", lambda *args: join_inputs.append(args[0]) or lookup(*args)
        )
        rows = collect_rows(current.table.read(), "status")
    assert len(rows) == 300 and rows.count(("kept",)) == 295
    assert [df.count() for df in join_inputs] == [5]


def test_upsert_joins_only_candidate_readings_with_updates(spark, monkeypatch):
    readings_df = table(
        spark,
        "readings",
        [(n, n % 3 or None, timestamp_at(0), 1.0) for n in range(300)],
    )
    updates_df = readings_df.filter("building_id < 5").selectExpr(
        "* except (meter_reading)", "2D meter_reading", "ts received_at", "1L update_id"
    )
    join_inputs, lookup = [], corrections.lookup
    monkeypatch.setattr(
        corrections,
        "lookup",
        lambda *args: join_inputs.append(args[0]) or lookup(*args),
    )
    rows = collect_rows(
        corrections.upsert_readings(readings_df, updates_df.union(updates_df))
    )
    assert_same_rows(
        rows, [(n, n % 3 or None, timestamp_at(0), 1.0 + (n < 5)) for n in range(300)]
    )
    assert [df.count() for df in join_inputs] == [5]
