"""Tests for the physical plan of a live statistics micro-batch."""

from buildtally.functions.clock import HOUR
from buildtally.streaming.landing import backfill
from buildtally.streaming.restating import LiveStats
from tests.support import record, rows, write_tables


def test_ranked_histogram_cells_use_sort_aggregate(
    spark, tmp_path, monkeypatch, capsys
):
    job = LiveStats(spark, f"{tmp_path}/out", ("job", "agent"), HOUR)
    original_upsert = job.table.upsert
    monkeypatch.setattr(
        job.table,
        "upsert",
        lambda df, **kwargs: df.explain() or original_upsert(df, **kwargs),
    )
    input_dir = write_tables(
        tmp_path / "in", build_history=[record(1, seconds=60), record(2, seconds=180)]
    )
    stats_df = backfill(job, input_dir, "build_history", min_batches=1)
    assert rows(stats_df, "success", "success_duration_min_50th") == [(2, 2.0)]
    plan = capsys.readouterr().out
    assert "SortAggregate" in plan and "ObjectHashAggregate" not in plan
