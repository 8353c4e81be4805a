"""Tests for batch job idempotency, crash recovery and invalid input handling. Corrupt inputs are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from buildtally.errors import DamagedHistoryError
from buildtally.jobs import refresh as refresh_job
from buildtally.jobs.collector import Collector
from buildtally.jobs.daily_stats import DailyStats
from buildtally.operators.stats import compute_bucket_stats
from buildtally.plans import collection, histories, reports, statistics
from buildtally.sinks import day_archive
from buildtally.sinks.batches import read_committed_table
from buildtally.sinks.day_archive import DayArchive
from buildtally.sinks.folders import Folder
from buildtally.sinks.history_table import HistoryTable
from buildtally.sinks.report_store import ReportStore
from tests.support import (
    Stop,
    to_datetime,
    read_data_files,
    fetch,
    make_history_df,
    line,
    to_history_line,
    listing,
    record,
    response,
    rows,
    stopping,
    write_tables,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def setting(job, server="https://ci.example.net"):
    return {"job": job, "server_url": server}


def test_refresh_keeps_previous_report_on_job_error_and_restarts_without_duplicates(
    spark, tmp_path, out
):
    jobs = ["fine", "unstable", "unreachable", "unconfigured"]
    first_run_at = to_datetime("2025-10-29 12:00")
    second_run_at = to_datetime("2025-10-30 12:00")
    first_input_dir = write_tables(
        tmp_path / "first",
        job_settings=[setting(job) for job in jobs],
        job_listings=[listing([1], job=job) for job in jobs],
        build_details=[fetch(1, job=job) for job in jobs],
    )
    second_input_dir = write_tables(
        tmp_path / "second",
        job_settings=[*map(setting, jobs[:3]), setting("unconfigured", server="")],
        job_listings=[
            listing([1, 2], job=job, http_status=503 if job == "unreachable" else 200)
            for job in jobs
        ],
        build_details=[
            fetch(2, "UNSTABLE" if job == "unstable" else "FAILURE", second_run_at, job)
            for job in jobs
        ],
    )
    refresh_job.refresh(spark, first_input_dir, out, first_run_at)
    with stopping(Collector, "run"), pytest.raises(Stop):
        refresh_job.refresh(spark, second_input_dir, out, second_run_at)

    assert rows(refresh_job.refresh(spark, second_input_dir, out, second_run_at)) == [
        ("fine", "reported", 2, 0, to_datetime("2025-10-30"), 0, 1),
        ("unconfigured", "bad_options", None, None, None, None, None),
        ("unreachable", "no_listing", None, None, None, None, None),
        ("unstable", "unknown_result", 2, 0, None, None, None),
    ]
    stored_keys = rows(HistoryTable(spark, f"{out}/history").builds(), "job", "number")
    assert stored_keys == sorted(
        [(job, 1) for job in jobs] + [("fine", 2), ("unstable", 2)]
    )
    published = ReportStore(spark, f"{out}/reports").read("header", "agent_stats")
    assert dict(rows(published["header"], "job", "generated_at")) == {
        **dict.fromkeys(jobs, first_run_at),
        "fine": second_run_at,
    }
    assert rows(published["agent_stats"], "job") == sorted(
        (job,) for job in [*jobs, "fine"]
    )


def test_incremental_ingest_retries_skipped_builds_and_backfills_only_new_jobs(
    spark, tmp_path, out
):
    running_dir = write_tables(
        tmp_path / "running",
        job_listings=[listing(latest=[3, 4], every=[1, 2, 3, 4])],
        build_details=[fetch(1), fetch(3, result=None)],
    )
    finished_dir = write_tables(
        tmp_path / "finished",
        job_listings=[listing(latest=[3, 4], every=[1, 2, 3, 4])],
        build_details=[fetch(number) for number in (1, 2, 3, 4)],
    )
    assert rows(collection.ingest_incremental(spark, running_dir, out), "number") == [
        (1,)
    ]
    assert rows(collection.ingest_incremental(spark, finished_dir, out), "number") == [
        (3,),
        (4,),
    ]


def test_daily_ingest_resumes_from_partially_processed_day(spark, tmp_path, out):
    input_dir = write_tables(
        tmp_path / "in",
        build_history=[record(1), record(1)],
        job_listings=[
            listing([1, 2, 3, 4], time="2025-10-01"),
            listing(every=[5], time="2025-10-04"),
        ],
        build_details=[
            fetch(2, start="2025-10-03", result="ABORTED"),
            *(fetch(number, start="2025-10-01") for number in (1, 2, 5)),
            fetch(3, start="2025-10-01", result=None),
            fetch(3, start="2025-10-02"),
            fetch(4, start="2025-10-03"),
        ],
    )
    history = HistoryTable(spark, f"{out}/history")
    expected_audit = [("job", date(2025, 10, day), 1, day + 1) for day in (1, 2, 3, 4)]
    assert (
        rows(collection.ingest_resume(spark, input_dir, out, until=date(2025, 10, 1)))
        == expected_audit[:1]
    )

    with stopping(Folder, "move", on_call=3), pytest.raises(Stop):
        collection.ingest_resume(spark, input_dir, out)
    assert rows(history.builds(), "number") == [(2,), (3,)]

    assert rows(collection.ingest_resume(spark, input_dir, out)) == expected_audit
    files_before = read_data_files(out)
    assert rows(collection.ingest_resume(spark, input_dir, out)) == expected_audit
    assert read_data_files(out) == files_before
    assert rows(history.builds(), "number", "result") == [
        (number, "SUCCESS") for number in (2, 3, 4, 5)
    ]


def test_file_ingest_appends_compact_json_idempotently_and_reports_corrupt_jobs(
    spark, tmp_path, out
):
    corrupt_line = line('{"number":', job="damaged")
    input_dir = write_tables(
        tmp_path / "in",
        history_lines=[line(to_history_line(record(1))), corrupt_line],
        job_listings=[listing([1, 2], job=job) for job in ("job", "damaged")],
        detail_responses=[
            response(fetch(number, job=job))
            for job in ("job", "damaged")
            for number in (1, 2)
        ],
    )
    assert rows(
        collection.ingest_history_files(spark, input_dir, out), "job", "number"
    ) == [("job", 2)]
    assert collection.ingest_history_files(spark, input_dir, out).isEmpty()

    (part_file,) = tmp_path.glob("out/history_files/lines/*/*/*/part-*")
    text = part_file.read_text()
    assert part_file.parent.name == "file=job.json"
    assert json.loads(text) == json.loads(to_history_line(record(2)))
    assert text == json.dumps(json.loads(text), separators=(",", ":")) + "\n"
    assert rows(read_committed_table(spark, f"{out}/left_out", "damaged_jobs")) == [
        ("damaged", 1, corrupt_line["line_id"])
    ]


@pytest.fixture
def files_with_faults(tmp_path):
    lines = [
        line(to_history_line(record(1, "FAILURE"))),
        line(to_history_line(record(2))),
        line(to_history_line(record(1)), job="damaged"),
        line("{", job="damaged"),
        line(to_history_line(record(1, "UNSTABLE")), job="unstable"),
    ]
    return write_tables(tmp_path / "in", history_lines=lines, build_history=[record(1)])


def test_load_quarantines_invalid_lines_or_fails_before_writing_in_strict_mode(
    spark, files_with_faults, out
):
    with pytest.raises(DamagedHistoryError, match="damaged.json"):
        histories.history_files_load(spark, files_with_faults, out, strict=True)
    assert read_data_files(out) == {}

    assert histories.history_files_load(spark, files_with_faults, out).count() == 4
    assert rows(
        read_committed_table(spark, out, "invalid_lines"), "file_name", "line"
    ) == [("damaged.json", "{")]


def test_history_files_report_lists_rejected_jobs(spark, files_with_faults, out):
    assert rows(
        histories.history_files_report(spark, files_with_faults, out),
        "job",
        "failure_pct",
    ) == [("job", 50.0)]
    rejected_jobs = rows(
        read_committed_table(spark, out, "refused_jobs"), "job", "verdict"
    )
    assert rejected_jobs == [("damaged", "damaged"), ("unstable", "unknown_result")]


def test_history_import_is_idempotent(spark, files_with_faults, out):
    def read_audit_counts():
        return rows(read_committed_table(spark, f"{out}/import_audit", "counts"))

    merged = rows(histories.history_import_merge(spark, files_with_faults, out))
    assert read_audit_counts() == [("damaged", 0, 1), ("job", 1, 1), ("unstable", 0, 1)]
    assert rows(histories.history_import_merge(spark, files_with_faults, out)) == merged
    assert read_audit_counts() == [("damaged", 1, 0), ("job", 2, 0), ("unstable", 1, 0)]


def test_interrupted_compaction_keeps_previous_snapshot(spark, out):
    archive = DayArchive(spark, out)
    archive.write(make_history_df(spark, [record(1), record(2, start="2025-10-01")]))
    with stopping(day_archive, "write_by_day"), pytest.raises(Stop):
        archive.write(make_history_df(spark, [record(3)]))
    assert rows(archive.builds(), "number", "day") == [
        (1, date(2025, 10, 29)),
        (2, date(2025, 10, 1)),
    ]
    assert rows(archive.builds("job", last_day=date(2025, 10, 1)), "number") == [(2,)]


def test_recomputing_affected_days_matches_full_recomputation(spark, out):
    base_records = [
        record(1, start="2025-01-05"),
        record(2, start="2025-10-01"),
        record(3, "UNSTABLE", "2025-10-02"),
    ]
    history = HistoryTable(
        spark, f"{out}/history", make_history_df(spark, base_records)
    )
    stats = DailyStats(spark, f"{out}/stats")
    stats.catch_up(history)

    history.append(
        make_history_df(
            spark,
            [
                record(4, start="2025-01-05", seconds=60),
                record(5, "NOT_BUILT", "2025-10-01"),
            ],
        )
    )
    history.append(make_history_df(spark, [record(6, "FAILURE", "2025-10-02")]))
    assert rows(stats.catch_up(history), "bucket", "action", "total") == [
        (to_datetime("2025-01-05"), "update", 2),
        (to_datetime("2025-10-02"), "insert", 1),
    ]
    assert rows(stats.read()) == rows(compute_bucket_stats(history.builds(), ["job"]))

    files_before = read_data_files(out)
    assert stats.catch_up(history).isEmpty()
    assert read_data_files(out) == files_before


def test_invalid_input_is_quarantined_with_reason(spark, tmp_path, out):
    input_dir = write_tables(
        tmp_path / "in",
        job_listings=[
            listing([1]),
            *[listing(body="{")] * 2,
            listing(http_status=None, body=None),
        ],
        detail_responses=[response(fetch(1)), response(fetch(2), body="<html>")],
        report_requests=[
            {
                "request_id": len(job),
                "job": job,
                "requested_at": to_datetime("2025-10-30"),
            }
            for job in ("", "a")
        ],
    )
    collection.listing_scan(spark, input_dir, f"{out}/a")
    assert rows(
        read_committed_table(spark, f"{out}/a", "listings"), "status", "body"
    ) == [
        ("http_error", None),
        ("malformed", "{"),
        ("ok", None),
    ]
    collection.detail_scan(spark, input_dir, f"{out}/b")
    details_df = read_committed_table(spark, f"{out}/b", "details").selectExpr(
        "status", "body", "actions[1].parameters[0].value"
    )
    assert rows(details_df) == [("malformed", "<html>", None), ("ok", None, "check")]
    reports.requested_reports(spark, input_dir, f"{out}/c")
    assert rows(
        read_committed_table(spark, f"{out}/c", "requests_without_job"), "request_id"
    ) == [(0,)]


def test_stats_files_are_sorted_by_series_and_time(spark, odd_dir, tmp_path):
    statistics.agent_stats_daily(spark, odd_dir, str(tmp_path))
    files = list(tmp_path.glob("agent_stats/**/*.parquet"))
    assert files
    for path in files:
        sort_keys = [
            (row["job"], row["agent"], row["bucket"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("table", ["job_stats", "agent_stats"])
def test_single_job_stats_update_preserves_other_jobs(spark, tmp_path, out, table):
    run_report = getattr(statistics, f"{table}_daily")
    records = [record(1, job=job) for job in ("job", "other")]
    run_report(spark, write_tables(tmp_path / "first", build_history=records), out)
    second_input_dir = write_tables(
        tmp_path / "second", build_history=[*records, record(2), record(2, job="other")]
    )
    assert rows(
        run_report(spark, second_input_dir, out, job="job"), "job", "total"
    ) == [("job", 2)]
    assert rows(read_committed_table(spark, out, table), "job", "total") == [
        ("job", 2),
        ("other", 1),
    ]


def test_clock_repair_requires_majority_and_at_least_three_agreeing_anchors(
    spark, tmp_path, out
):
    def make_history_lines(job, *start_times):
        return [
            line(to_history_line(record(number, start=start)), job)
            for number, start in enumerate(start_times, 1)
        ]

    correct = "2025-10-29 10:00"
    ahead = "2025-10-29 15:30"
    behind = "2025-10-29 02:00"
    lines = make_history_lines(
        "ahead", ahead, ahead, ahead, behind, "0001-01-01 05:25"
    ) + make_history_lines("split", *[ahead, behind] * 3)
    lines += [
        *make_history_lines("few", behind, behind),
        *make_history_lines("alone", behind),
        line("{", "alone"),
    ]
    stored_records = [
        record(number, start="2025-01-05", job="ahead") for number in (1, 2, 3)
    ]
    stored_records += [
        record(number, start=f"{correct}:00.9", job="ahead") for number in (3, 4)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        history_lines=lines,
        build_details=[
            fetch(1, None, behind, "ahead"),
            fetch(1, job="ahead"),
            fetch(1, start=behind, job="ahead"),
        ],
        detail_responses=[
            response(fetch(1, start=behind, job="ahead")),
            response(fetch(2, job="ahead")),
        ],
        build_history=stored_records
        + [
            record(number, job=job)
            for job in ("split", "few")
            for number in range(1, 7)
        ],
    )
    repaired_df = histories.history_clock_repair(spark, input_dir, out)
    expected_offsets = [
        ("ahead", 4, 19_800),
        ("alone", 0, None),
        ("few", 2, None),
        ("split", 6, None),
    ]
    assert rows(read_committed_table(spark, out, "offsets")) == expected_offsets
    assert rows(
        repaired_df.filter("job IN ('ahead', 'alone')"),
        "job",
        "number",
        "start_time",
        "end_time",
    ) == [
        *(
            ("ahead", number, to_datetime(correct), to_datetime("2025-10-29 10:10"))
            for number in (1, 2, 3)
        ),
        ("ahead", 4, to_datetime("2025-10-28 20:30"), to_datetime("2025-10-28 20:40")),
        ("ahead", 5, None, to_datetime("0001-01-01 00:05")),
        ("alone", 1, to_datetime(behind), to_datetime("2025-10-29 02:10")),
    ]
    assert rows(read_committed_table(spark, out, "invalid_lines"), "job", "line") == [
        ("alone", "{")
    ]
