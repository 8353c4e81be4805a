"""End-to-end tests for repeated runs over growing input. Malformed inputs are synthetic."""

import pytest

from buildtally.errors import BuildtallyError
from buildtally.jobs.daily_stats import DailyStats
from buildtally.jobs.single_job import open_last_runs, run_job
from buildtally.jobs.tally import HourlyHistogram, compute_hourly_histogram
from buildtally.operators.records import RecordRules
from buildtally.operators.stats import compute_bucket_stats
from buildtally.plans import collection, collection_steps, runs
from buildtally.schemas import REPORT_TABLES
from buildtally.sinks import history_table
from buildtally.sinks.history_table import HistoryTable
from buildtally.sinks.report_store import ReportStore
from buildtally.sinks.set_aside import Quarantine
from tests.support import (
    to_datetime,
    read_data_files,
    epoch_ms,
    fetch,
    make_history_df,
    line,
    to_history_line,
    listing,
    parameters,
    record,
    response,
    rows,
    write_tables,
)

NOW = to_datetime("2025-10-30 12:00")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def make_job_settings(*jobs):
    return [
        {"job": job, "server_url": "https://ci.example.net", "range_hours": 72}
        for job in jobs
    ]


def test_mixed_fleet_refresh_reports_all_jobs_and_ingests_incrementally(
    spark, tmp_path, out
):
    jobs = ["table", "text", "damaged"]
    tables = {
        "job_settings": make_job_settings(*jobs),
        "job_listings": [
            *(listing([1, 2, 3], job=job) for job in jobs),
            listing(job="text", body="{"),
        ],
        "build_history": [record(1, "FAILURE", job="table")],
        "history_lines": [
            *(line(to_history_line(record(1)), job) for job in jobs),
            line("{", "damaged"),
        ],
        "detail_responses": [
            *(response(fetch(2, "ABORTED", job=job)) for job in jobs),
            response(fetch(9), body=""),
        ],
        "build_details": [fetch(2, job="table"), fetch(3, job="table", actions=None)],
    }
    columns = (
        "job",
        "status",
        "stored",
        "added",
        "agent",
        "success",
        "failure",
        "aborted",
    )
    assert rows(
        runs.mixed_fleet_refresh(
            spark, write_tables(tmp_path / "first", **tables), out, NOW
        ),
        *columns,
    ) == [
        ("damaged", "damaged", *[None] * 6),
        *(("table", "reported", 1, 1, agent, 1, 1, 0) for agent in ("a", None)),
        *(("text", "reported", 1, 1, agent, 1, 0, 1) for agent in ("a", None)),
    ]
    published = ReportStore(spark, f"{out}/reports").read(job="text")
    assert {name: table.count() for name, table in published.items()} == dict.fromkeys(
        REPORT_TABLES, 1
    )

    tables["history_lines"].append(line(to_history_line(record(1, "FAILURE")), "text"))
    tables["detail_responses"].append(response(fetch(3, job="text")))
    second_run_df = runs.mixed_fleet_refresh(
        spark, write_tables(tmp_path / "second", **tables), out, NOW
    )
    assert rows(second_run_df.filter("agent = 'a'"), *columns) == [
        ("table", "reported", 2, 0, "a", 1, 1, 0),
        ("text", "reported", 2, 1, "a", 1, 1, 1),
    ]
    quarantine = Quarantine(spark, f"{out}/history")
    reasons = [
        rows(quarantine.read(kind), "reason")
        for kind in ("lines", "listings", "answers", "fetches")
    ]
    assert reasons == [
        [("not_a_record",)],
        [("malformed",)],
        [("malformed",)],
        [("no_queue",)],
    ]


def test_single_job_run_writes_full_history_as_lines_without_affecting_other_jobs(
    spark, tmp_path, out
):
    name = "_сборка:" + "я" * 60
    tokyo_rules = RecordRules(time_zone="Asia/Tokyo", url_prefix="x/")
    input_dir = write_tables(
        tmp_path / "in",
        job_listings=[listing([1, 2, 3], job=job) for job in (name, "other")],
        build_history=[record(1, "FAILURE", job=name)],
        history_lines=[
            line(to_history_line(record(number)), name) for number in (1, 2)
        ],
        build_details=[
            fetch(3, start="2025-10-29 20:00", job=name),
            fetch(1, "UNSTABLE", job="other"),
        ],
    )
    assert run_job(spark, input_dir, out, name, NOW, 36, tokyo_rules) == "reported"
    files_before = read_data_files(f"{out}/history_files")
    assert run_job(spark, input_dir, out, name, NOW, 72, tokyo_rules) == "reported"
    assert read_data_files(f"{out}/history_files") == files_before
    assert run_job(spark, input_dir, out, "other") == "unknown_result"

    assert rows(
        collection_steps.history_scan(spark, out),
        "job",
        "number",
        "result",
        "start_time",
    ) == [
        (name, 1, "FAILURE", to_datetime("2025-10-29 10:00")),
        (name, 2, "SUCCESS", to_datetime("2025-10-29 10:00")),
        (name, 3, "SUCCESS", to_datetime("2025-10-30 05:00")),
        ("other", 1, "UNSTABLE", to_datetime("2025-10-29 10:00")),
    ]
    stats = rows(
        ReportStore(spark, f"{out}/reports").table("job_stats"),
        "job",
        "bucket",
        "total",
    )
    assert stats == [
        (name, to_datetime("2025-10-29"), 2),
        (name, to_datetime("2025-10-30"), 1),
    ]
    assert rows(open_last_runs(spark, out).read(), "job", "status") == [
        (name, "reported"),
        ("other", "unknown_result"),
    ]


@pytest.mark.parametrize("name", [None, ""])
def test_run_job_fails_fast_without_job_name(name):
    with pytest.raises(BuildtallyError, match="name of a job"):
        run_job(None, "in", "out", name)


def test_refresh_skips_reranking_old_records_and_respects_job_filter(
    spark, tmp_path, out, monkeypatch
):
    tables = {
        "job_settings": make_job_settings("job", "other"),
        "job_listings": [listing([500, 501, 502], job=job) for job in ("job", "other")],
        "build_history": [record(number, start="2025-01-05") for number in range(500)],
        "build_details": [fetch(500), fetch(500, job="other")],
    }
    collection.refresh_run(spark, write_tables(tmp_path / "first", **tables), out, NOW)

    dedup_inputs = []
    deduplicate = history_table.one_per_build
    tables["build_details"].append(fetch(501, "FAILURE"))
    with monkeypatch.context() as patch:
        patch.setattr(
            history_table,
            "one_per_build",
            lambda df, order: dedup_inputs.append(df) or deduplicate(df, order),
        )
        second_run_df = collection.refresh_run(
            spark, write_tables(tmp_path / "second", **tables), out, NOW
        )
    assert rows(second_run_df)[0] == (
        "job",
        "reported",
        501,
        1,
        to_datetime("2025-10-29"),
        1,
        1,
    )
    assert sum(records.count() for records in dedup_inputs) == 0

    tables["build_details"] += [fetch(502), fetch(502, job="other")]
    third_run_df = collection.refresh_run(
        spark, write_tables(tmp_path / "third", **tables), out, NOW, job="other"
    )
    assert rows(third_run_df, "job", "stored", "added") == [("other", 1, 1)]
    stats = rows(
        ReportStore(spark, f"{out}/reports").table("agent_stats"),
        "job",
        "bucket",
        "total",
    )
    assert stats == [
        ("job", to_datetime("2025-10-28"), 0),
        ("job", to_datetime("2025-10-29"), 2),
        ("other", to_datetime("2025-10-29"), 2),
    ]


def test_incremental_stats_match_full_recompute_when_base_changes(spark, out):
    stats = DailyStats(spark, f"{out}/stats")
    histogram = HourlyHistogram(spark, f"{out}/tally")
    since = to_datetime("2025-03-01")

    def refresh_and_verify(base, new_records=(), compact=False):
        history = HistoryTable(spark, f"{out}/history", make_history_df(spark, base))
        if new_records:
            history.append(make_history_df(spark, new_records))
        if compact:
            history.compact()
        changes = rows(stats.catch_up(history).selectExpr("month(bucket)", "action"))
        assert rows(stats.read()) == rows(
            compute_bucket_stats(history.builds(), ["job"])
        )
        assert rows(histogram.catch_up(history, since)) == rows(
            compute_hourly_histogram(history.builds(), since)
        )
        return changes

    base = [
        record(1, start="2025-01-05"),
        record(2, start="2025-02-05"),
        record(3, start="2025-02-05", agent=None),
    ]
    assert refresh_and_verify(base, [record(10)]) == [
        (1, "insert"),
        (2, "insert"),
        (10, "insert"),
    ]
    base += [
        record(4, start="2025-04-05"),
        record(1, "FAILURE", "2025-03-05"),
        record(3, "UNSTABLE", agent="b"),
    ]
    changes = refresh_and_verify(base, [record(11)], compact=True)
    assert changes == [(2, "update"), (3, "insert"), (4, "insert"), (10, "update")]
    assert refresh_and_verify(base[:1]) == [(1, "insert"), (10, "insert")]


def test_fetches_with_out_of_range_times_are_quarantined_without_blocking_ingestion(
    spark, tmp_path, out, caplog
):
    microsecond_fetch = fetch(1, "FAILURE", timestamp_ms=1_761_732_000_000_000)
    overflow_fetch = fetch(2, duration_ms=2**63 - 1)
    details = [microsecond_fetch, microsecond_fetch, overflow_fetch, fetch(1)]
    input_dir = write_tables(
        tmp_path / "in", job_listings=[listing([1, 2])], build_details=details
    )
    assert rows(
        collection.ingest_incremental(spark, input_dir, out), "number", "result"
    ) == [(1, "SUCCESS")]
    quarantined = rows(
        Quarantine(spark, f"{out}/history").read("fetches"), "fetch_id", "reason"
    )
    assert quarantined == [
        (detail["fetch_id"], "time_out_of_range")
        for detail in (microsecond_fetch, overflow_fetch)
    ]
    assert "set aside" in caplog.text
    for query in (
        collection.build_times_local,
        collection.build_records_all_triggers,
        collection_steps.build_records,
    ):
        assert rows(query(spark, input_dir), "number", "start_time", "end_time") == [
            (1, None, None),
            (2, to_datetime("2025-10-29 10:00"), None),
        ]


def test_timestamp_range_check_uses_local_time_zone(spark, tmp_path):
    utc_overflow_fetch = fetch(2, timestamp_ms=epoch_ms("9999-12-31 23:00") + 7_200_000)
    input_dir = write_tables(
        tmp_path, build_details=[fetch(1, start="0001-01-01 04:55"), utc_overflow_fetch]
    )
    assert rows(
        collection.build_times_local(spark, input_dir, "-05:00"),
        "number",
        "start_time",
        "end_time",
    ) == [
        (1, None, to_datetime("0001-01-01 00:05")),
        (2, to_datetime("9999-12-31 20:00"), to_datetime("9999-12-31 20:10")),
    ]


def test_named_job_does_not_inherit_example_settings(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        runs, "run_job", lambda *args: calls.append((*args[3:6], args[6].time_zone))
    )
    runs.single_job_run(spark, "in", "out", job="mine")
    runs.single_job_run(spark, "in", "out")
    example = (
        "release-package",
        to_datetime("2025-10-30 07:20"),
        168,
        "America/Los_Angeles",
    )
    assert calls == [("mine", None, None, "UTC"), example]


def test_project_forward_fill_respects_order_by(spark, tmp_path):
    project_fetches = [
        fetch(
            n, actions=[None, parameters(ZUUL_PIPELINE="check", ZUUL_PROJECT=f"p{n}")]
        )
        for n in (1, 3)
    ]
    input_dir = write_tables(tmp_path, build_details=[*project_fetches, fetch(2)])
    assert rows(collection.carry_project(spark, input_dir, order_by="-number"))[1] == (
        "job",
        2,
        "p3",
        3,
    )
