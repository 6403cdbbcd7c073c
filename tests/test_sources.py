"""Tests for input readers, CSV import and export, and crash-safe tables."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, timestamp_at, collect_rows, settings, table
from wattloom.jobs.corrections import CurrentReadings
from wattloom.operators.frames import small_frame
from wattloom.schema import BUILDINGS_SCHEMA, READINGS_SCHEMA
from wattloom.sources import filesystem
from wattloom.sources.csv_files import read_csv, read_csv_inferred, write_csv
from wattloom.sources.deliveries import WEATHER_LAYOUT, validate_lines, read_lines
from wattloom.sources.inputs import Inputs, read_parquet
from wattloom.sources.meter_folders import MeterPartitionedTable
from wattloom.sources.stored import AppendTable, KeyedTable
from wattloom.sources.workspace import (
    materialize,
    materialize_step,
    scratch_path,
    get_checkpoint_folder,
)

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, line_breaks):
    texts = [
        " padded ",
        'a,"b"',
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "\rc",
        "\n",
        "back\\",
        '\\"',
        "#tag",
    ]
    texts += [
        "\t",
        " ",
        "e\u0301 é 😀",
        "\ufeffmark",
        "nul\0l",
        "None",
        "\0",
        "a\u2028b",
    ]
    texts = [text for text in texts if line_breaks or not {"\r", "\n"} & set(text)]
    df = small_frame(
        spark, [(text, text) for text in texts], "first string, last string"
    )
    write_csv(df.coalesce(2), str(tmp_path))
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path), df.schema)), collect_rows(df)
    )


def test_csv_export_preserves_numbers_and_timestamps_and_overwrites(spark, tmp_path):
    rows = [
        (2**63 - 1, -1, datetime(2016, 10, 16, 0, 30, 0, 1), 0.1 + 0.2),
        (-5, 0, datetime(1, 1, 1), 5e-324),
        (0, 0, datetime(9999, 12, 31), None),
    ]
    for _ in range(2):
        write_csv(table(spark, "readings", rows), str(tmp_path))
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path), READINGS_SCHEMA)), rows
    )
    assert (0.1 + 0.2,) in collect_rows(
        read_csv(spark, str(tmp_path), READINGS_SCHEMA), "meter_reading"
    )


def test_read_csv_matches_columns_by_name_and_parses_null_tokens(spark, tmp_path):
    path = tmp_path / "readings.csv"
    header = b"meter_reading,timestamp,x,meter,building_id"
    path.write_bytes(header + b"\r\nNaN,2016-01-01 02:00:00,,3.0,7\r\n")
    assert collect_rows(read_csv(spark, str(path), READINGS_SCHEMA)) == [
        (7, 3, timestamp_at(2), None)
    ]


def test_schema_inference_uses_all_values_in_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,with gap,note,unknown\n1,2,3,\n-2,NA,4,nan\n")
    (tmp_path / "b.csv").write_text("id,with gap,note,unknown\n3,5,five,\n")
    df = read_csv_inferred(spark, str(tmp_path))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
    ]
    expected = [(1, 2, "3", None), (-2, None, "4", None), (3, 5, "five", None)]
    assert_same_rows(collect_rows(df), expected)


def test_csv_export_partitioned_by_meter_round_trips(spark, tmp_path):
    rows = [(1, meter, timestamp_at(0), 1.5) for meter in (0, 3)]
    write_csv(table(spark, "readings", rows), str(tmp_path), partition_by=["meter"])
    assert (tmp_path / "meter=3").is_dir()
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path), READINGS_SCHEMA)), rows
    )


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("building_id,meter,ts\n1,0,2016-01-01 00:00:00\n", "lacks the columns"),
        (
            "building_id,meter,ts,meter_reading\n1,0,2016-02-30 00:00:00,1\n",
            "unreadable ts",
        ),
        ("building_id,meter,ts,meter_reading\n1,0,,1\n", "unreadable ts: nothing"),
        (
            "building_id,meter,ts,meter_reading\n1,0.5,2016-01-01 00:00:00,1\n",
            "unreadable meter",
        ),
        (
            "building_id,meter,ts,meter_reading\n1,0,2016-01-01 00:00:00,inf\n",
            "reading: inf",
        ),
        (
            "building_id,meter,ts,meter_reading\n1,0,2016-01-01 00:00:00,NAN\n",
            "reading: NAN",
        ),
        ("building_id,meter,ts,meter_reading\n1,0,2016,1\n", "unreadable ts: 2016"),
        (
            "building_id,meter,ts,meter_reading\n1,0,2016-01-01 05:00:00+02:00,1\n",
            "unreadable ts",
        ),
    ],
)
def test_malformed_csv_input_raises(spark, tmp_path, content, message):
    (tmp_path / "readings.csv").write_text(content)
    with pytest.raises(Exception, match=message):
        Inputs(spark, str(tmp_path), "csv")["readings"]


def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_parquet_rejects_schema_mismatch(spark, tmp_path):
    spark.sql("select 1 as building_id, 2L as site_id").write.parquet(f"{tmp_path}/b")
    with pytest.raises(
        ValueError, match="building_id should be bigint but is int.*but is absent"
    ):
        read_parquet(spark, f"{tmp_path}/b", BUILDINGS_SCHEMA)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" if n % 9 else "" for n in range(300)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        lines = read_lines(spark, str(tmp_path))
        actual = collect_rows(
            lines.withColumn("file_name", F.substring_index("file_name", "/", -1))
        )
    assert_same_rows(
        actual, [(f, *n) for f, lines in files.items() for n in enumerate(lines, 1)]
    )


def test_same_named_files_in_different_folders_use_their_own_headers(spark, tmp_path):
    values_by_header = {
        "air_temperature,wind_speed": "30,4",
        "wind_speed,air_temperature": "4,30",
    }
    for folder, (header, values) in zip(["d1", "d2"], values_by_header.items()):
        (tmp_path / folder).mkdir()
        text = f"site_id,timestamp,{header}\n1,2016-01-01 00:00:00,{values}\n"
        (tmp_path / folder / "w.csv").write_text(text)
    validated_df = validate_lines(read_lines(spark, str(tmp_path)), WEATHER_LAYOUT)
    assert (
        collect_rows(validated_df, "line_no", "air_temperature", "wind_speed")
        == [(2, 30, 4)] * 2
    )


def test_meter_partition_is_overwritten_and_read_in_isolation(spark, tmp_path):
    meter_table = MeterPartitionedTable(spark, str(tmp_path), READINGS_SCHEMA)
    meter_table.write(
        table(spark, "readings", [(1, meter, timestamp_at(0), 1) for meter in (0, 3)])
    )
    other_files = set((tmp_path / "meter=0").iterdir())
    meter_table.write_meter(
        table(spark, "readings", [(1, meter, timestamp_at(0), 2) for meter in (0, 3)]),
        3,
    )
    assert set((tmp_path / "meter=0").iterdir()) == other_files
    assert_same_rows(
        collect_rows(meter_table.read()),
        [(1, 0, timestamp_at(0), 1), (1, 3, timestamp_at(0), 2)],
    )
    assert all("meter=3" in path for path in meter_table.read_meter(3).inputFiles())
    assert meter_table.read_meter(2).isEmpty()


def test_upsert_replaces_all_rows_for_a_key_across_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], max_changes=2
    )
    expected = []
    for rows in [
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")],
        [(1, "e"), (3, "f")],
        [(None, "g"), (3, "h"), (3, "h")],
        [(4, "i")],
        [(2, None)],
    ]:
        keyed_table.upsert(small_frame(spark, rows, KEY_VALUE_SCHEMA))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(collect_rows(keyed_table.read()), expected)
    assert len(keyed_table.superseded_folders()) == 3


def test_append_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    append_table.append(small_frame(spark, [(1, "kept")], KEY_VALUE_SCHEMA), 0)
    small_frame(spark, [(2, "torn")], KEY_VALUE_SCHEMA).write.parquet(
        f"{tmp_path}/00000001-changes"
    )
    assert collect_rows(append_table.read()) == [(1, "kept")]
    for value in ("redone", "repeated"):
        append_table.append(small_frame(spark, [(2, value)], KEY_VALUE_SCHEMA), 1)
    assert_same_rows(collect_rows(append_table.read()), [(1, "kept"), (2, "redone")])


def test_merge_handles_out_of_order_and_replayed_updates(spark, tmp_path):
    current = CurrentReadings(spark, str(tmp_path))
    current.start_from(
        table(
            spark, "readings", [(1, 0, timestamp_at(0), 5), (1, 0, timestamp_at(1), 6)]
        )
    )
    newer = [
        (1, 1, 0, timestamp_at(1), None, timestamp_at(9)),
        (2, 1, 0, timestamp_at(2), 8, timestamp_at(9)),
    ]
    older = [
        (3, 1, 0, timestamp_at(1), 1, timestamp_at(8)),
        (4, 1, 0, timestamp_at(2), 1, timestamp_at(8)),
    ]
    for batch in (newer, older, newer):
        current.merge(table(spark, "reading_updates", batch))
    assert_same_rows(
        collect_rows(
            current.table.read(), "ts", "meter_reading", "update_id", "status"
        ),
        [
            (timestamp_at(0), 5, None, "kept"),
            (timestamp_at(1), None, 1, "updated"),
            (timestamp_at(2), 8, 2, "inserted"),
        ],
    )


def test_scratch_path_is_under_checkpoint_folder(spark):
    assert scratch_path(spark, "example").startswith(get_checkpoint_folder(spark))


def test_materialize_step_cleans_up_only_its_own_intermediate_tables(spark, tmp_path):
    upstream_df = materialize(spark.range(3), "earlier")
    intermediate_dfs = []

    def run_step():
        intermediate_dfs.append(materialize(upstream_df.filter("id > 0"), "inner"))
        return intermediate_dfs[0]

    assert materialize_step(run_step, "result").count() == 2
    assert upstream_df.count() == 3
    assert not any(
        filesystem.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )
    with pytest.raises(ValueError, match="not made by this run"):
        filesystem.remove_from_run_folder(spark, str(tmp_path))


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
