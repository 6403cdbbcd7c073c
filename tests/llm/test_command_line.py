"""Tests that the CLI writes the result of a text query."""

import pytest

from wattloom.llm.__main__ import main
from wattloom.llm.queries import read_table


@pytest.mark.parametrize(
    ("command", "table", "key"),
    [("chats", "conversations", "conv_id"), ("fingerprints", "documents", "doc_id")],
)
def test_writes_one_row_per_key(spark, sample_folder, tmp_path, command, table, key):
    main([command, sample_folder, str(tmp_path)], spark)
    keys_df = read_table(spark, sample_folder, table).select(key).distinct()
    assert sorted(spark.read.parquet(str(tmp_path)).select(key).collect()) == sorted(
        keys_df.collect()
    )
