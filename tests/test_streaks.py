"""Tests for failure streaks that cross the partitions within which builds are sorted."""

from buildtally.operators.streaks import failure_streaks
from tests.support import to_datetime, make_history_df, record, rows


def test_streaks_merge_across_blocks_and_hours_without_hash_aggregation(spark, capsys):
    start_times = ["10:00"] * 6 + ["11:00", "11:30", "12:00", "13:00"]
    builds = [
        record(
            4092 + offset,
            "SUCCESS" if result == "S" else "FAILURE",
            f"2025-10-29 {start}",
        )
        for offset, (result, start) in enumerate(zip("SFSFFFFSSF", start_times))
    ]
    streaks = failure_streaks(make_history_df(spark, builds))
    assert rows(streaks, "first_number", "last_number", "failures", "fixed_at") == [
        (4093, 4093, 1, to_datetime("2025-10-29 10:10")),
        (4095, 4098, 4, to_datetime("2025-10-29 11:40")),
        (4101, 4101, 1, None),
    ]
    streaks.explain()
    assert "HashAggregate" not in capsys.readouterr().out
