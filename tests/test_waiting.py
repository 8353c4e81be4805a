"""Tests for incremental ingestion that reads only new responses and pending records."""

import pytest

from buildtally.jobs.collect import collect
from buildtally.operators.records import RecordRules
from buildtally.plans.collection import ingest_history_files, ingest_incremental
from buildtally.sinks.batches import read_committed_table
from buildtally.sinks.history_table import HistoryTable
from tests.support import (
    to_datetime,
    read_data_files,
    fetch,
    land,
    line,
    to_history_line,
    listing,
    record,
    response,
    rows,
    corrupt_files,
    write_tables,
)


def deliver(folder, numbers, fetches, raw=False):
    table = "detail_responses" if raw else "build_details"
    land(folder / "job_listings.parquet", "job_listings", [listing(numbers)])
    land(folder / f"{table}.parquet", table, map(response, fetches) if raw else fetches)
    return str(folder)


@pytest.mark.parametrize(
    ("run", "place", "raw"),
    [
        (ingest_incremental, "history", False),
        (ingest_history_files, "history_files", True),
    ],
)
def test_build_listed_later_is_stored_without_rereading_old_responses(
    spark, tmp_path, run, place, raw
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    first_run_df = run(
        spark,
        deliver(input_dir, [1], [fetch(1), fetch(2, "FAILURE"), fetch(9)], raw),
        str(output_dir),
    )
    assert rows(first_run_df, "number") == [(1,)]

    corrupt_files(
        [
            *read_data_files(input_dir),
            *read_data_files(output_dir / place / "decoded" / "answers"),
        ]
    )
    land(input_dir / "job_listings.parquet", "job_listings", [listing([1, 2])])
    assert rows(run(spark, str(input_dir), str(output_dir)), "number", "result") == [
        (2, "FAILURE")
    ]


def test_late_arriving_earlier_fetch_replaces_pending_record_and_stored_records_are_pruned(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    late_fetch = fetch(2, "ABORTED")
    ingest_incremental(
        spark, deliver(input_dir, [1], [fetch(1), fetch(2), fetch(3)]), output_dir
    )

    corrupt_files(read_data_files(input_dir))
    assert rows(
        ingest_incremental(spark, deliver(input_dir, [2], [late_fetch]), output_dir),
        "number",
        "result",
    ) == [(2, "ABORTED")]
    assert rows(
        read_committed_table(spark, f"{output_dir}/history/waiting", "records"),
        "number",
    ) == [(2,), (3,)]


@pytest.mark.parametrize("run", [ingest_incremental, ingest_history_files])
def test_build_removed_from_initial_history_is_ingested_from_old_response(
    spark, tmp_path, run
):
    detail = fetch(2)
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_tables(
        input_dir,
        build_history=[record(2)],
        history_lines=[line(to_history_line(record(2)))],
        job_listings=[listing([2])],
        build_details=[detail],
        detail_responses=[response(detail)],
    )
    assert run(spark, str(input_dir), output_dir).isEmpty()

    for history_table in ("build_history", "history_lines"):
        (input_dir / f"{history_table}.parquet").unlink()
    assert rows(run(spark, str(input_dir), output_dir), "number") == [(2,)]


def test_pending_records_are_recomputed_when_rules_change(spark, tmp_path):
    input_dir = tmp_path / "in"
    history = HistoryTable(spark, str(tmp_path / "out"))
    assert collect(
        history, deliver(input_dir, [], [fetch(1, start="2025-10-29 10:00")])
    ).isEmpty()
    added_df = collect(
        history, deliver(input_dir, [1], []), RecordRules(time_zone="Asia/Tokyo")
    )
    assert rows(added_df, "start_time") == [(to_datetime("2025-10-29 19:00"),)]
