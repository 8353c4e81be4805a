"""Tests for the keyed state that stores the latest record for each build."""

from buildtally.plans.streams import stream_job_stats
from buildtally.streaming import changes
from tests.support import record, rows, write_tables


def test_shared_state_entries_preserve_nulls_extreme_timestamps_and_large_integers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "STATE_ENTRIES", 2)
    large_int = 2**53 + 1
    builds = [
        record(1, start="1600-01-01 23:59:59", duration_sec=None),
        record(2, start="9000-01-01 23:59:59.999999", duration_sec=large_int),
        record(3, start="9000-01-01", duration_sec=large_int + 2),
        *(record(1, job=f"small-{n}") for n in range(50)),
        record(3, "FAILURE", "1600-01-01", seconds=5),
    ]
    stats_df = stream_job_stats(
        spark, write_tables(tmp_path / "in", build_history=builds), f"{tmp_path}/out"
    )
    select_exprs = (
        "string(date(bucket))",
        "success",
        "failure",
        "duration_sec_min",
        "duration_sec_max",
    )
    expected = [("1600-01-01", 1, 1, 5, 5), ("9000-01-01", 1, 0, large_int, large_int)]
    assert rows(stats_df.filter("job = 'job'").selectExpr(*select_exprs)) == expected
    assert stats_df.filter("job <> 'job' AND success = 1").count() == 50
    assert spark.read.load(f"{tmp_path}/out/_stream", "statestore").count() == 2
