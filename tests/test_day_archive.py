"""Test that an incrementally synced archive matches a full rebuild from the build history."""

from datetime import date
from random import Random

import pytest

from buildtally.jobs.archive import sync_archive
from buildtally.plans.catalog import QUERIES
from buildtally.sinks import day_archive
from buildtally.sinks.day_archive import DayArchive
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    Stop,
    assert_same_rows,
    to_datetime,
    connect_duckdb,
    land,
    record,
    rows,
    corrupt_files,
    stopping,
    write_tables,
)


@pytest.fixture
def follow(spark, tmp_path):
    def append_and_sync(records):
        land(tmp_path / "in/build_history.parquet", "build_history", records)
        return sync_archive(spark, f"{tmp_path}/in", f"{tmp_path}/archive")

    return append_and_sync


def test_out_of_order_edge_case_records_match_full_archive_and_report(
    spark, tmp_path, follow
):
    records = list(generate_edge_case_tables(seed=7)["build_history"])
    Random(1).shuffle(records)
    for batch_index in range(3):
        archive = follow(records[batch_index::3])
    conn = connect_duckdb(write_tables(tmp_path / "whole", build_history=records))
    assert_same_rows(
        rows(archive.builds().drop("day")),
        conn.execute(QUERIES["history_compact"].sql).fetchall(),
    )
    report = QUERIES["agent_stats_hourly"]
    assert_same_rows(
        rows(report.run(spark, archive.folder.path)),
        conn.execute(report.sql).fetchall(),
    )


def test_sync_rewrites_only_affected_partitions_without_reading_older_files(
    tmp_path, follow
):
    old_records = [record(number, start="2025-01-05") for number in range(64)]
    follow(
        [
            *old_records,
            record(64, start="2025-10-27", agent="b"),
            record(65, start="2025-10-28"),
        ]
    )
    corrupt_files(
        [
            *tmp_path.glob("in/*/*"),
            *tmp_path.glob("archive/records/*/day=2025-01-05/*.parquet"),
        ]
    )

    archive = follow(
        [record(64, "FAILURE", "2025-10-29", agent="b"), record(66, start="2025-10-30")]
    )
    latest_batch_dir = max(tmp_path.glob("archive/records/batch=*"))
    # The only build on 2025-10-27 moved to another day, so that partition needs no directory.
    assert sorted(archive.folder.note("restated")) == [
        "2025-10-27",
        "2025-10-29",
        "2025-10-30",
    ]
    assert sorted(path.name for path in latest_batch_dir.glob("day=*")) == [
        "day=2025-10-29",
        "day=2025-10-30",
    ]
    recent_df = archive.builds(first_day=date(2025, 10, 1))
    assert rows(recent_df, "number", "versions", "conflicting") == [
        (64, 2, True),
        (65, 1, False),
        (66, 1, False),
    ]
    # Agent b's only build moved into the report range, so its series no longer starts before the range.
    range_df = archive.range_view(to_datetime("2025-10-29"), ["job", "agent"]).builds
    expected_starts = [("a", "2025-01-05"), ("a", "2025-10-30"), ("b", "2025-10-29")]
    assert rows(range_df, "agent", "start_time") == [
        (agent, to_datetime(start)) for agent, start in expected_starts
    ]


def test_interrupted_or_empty_sync_is_noop_and_retry_is_idempotent(
    spark, tmp_path, follow
):
    follow([])
    follow([record(1)])
    with stopping(day_archive, "write_by_day"), pytest.raises(Stop):
        follow([record(1, "FAILURE")])
    assert rows(
        DayArchive(spark, f"{tmp_path}/archive").builds(), "result", "versions"
    ) == [("SUCCESS", 1)]
    for _ in range(2):
        assert rows(follow([]).builds(), "result", "versions") == [("FAILURE", 2)]
