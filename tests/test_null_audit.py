"""Null counts before and after filling reuse one shuffled, cached copy of the readings."""

from wattloom.queries import audits


def test_fill_stages_reuse_rows_cached_for_initial_null_count(
    spark, odd_folder, capsys, monkeypatch
):
    null_counts = audits.null_counts
    monkeypatch.setattr(
        audits, "null_counts", lambda *args: args[0].explain() or null_counts(*args)
    )
    assert audits.null_counts_by_stage(spark, odd_folder).count() == 80
    assert "InMemoryTableScan" in capsys.readouterr().out
