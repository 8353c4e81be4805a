"""Tests for the command-line interface."""

from datetime import UTC, datetime

import pytest

from buildtally.cli import main
from buildtally.plans.catalog import QUERIES
from buildtally.sinks.history_table import HistoryTable
from tests.support import (
    to_datetime,
    fetch,
    land,
    to_history_line,
    listing,
    record,
    response,
    rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_report_prints_after_refresh_and_compact(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "in",
        job_settings=[
            {"job": "lint", "server_url": "https://ci.example.net", "range_hours": 36}
        ],
        job_listings=[listing([1], job="lint")],
        build_details=[fetch(1, job="lint", actions=None)],
    )
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "refresh",
                data_dir,
                output_dir,
                "--as-of",
                "2025-10-30",
                "--all-triggers",
                "--time-zone",
                "Asia/Tokyo",
            ]
        )
        == 0
    )
    assert main(["compact", output_dir]) == 0
    assert main(["report", output_dir, "lint"]) == 0
    assert "lint for last 1 days" in capsys.readouterr().out
    assert rows(
        HistoryTable(spark, f"{output_dir}/history").builds(), "start_time"
    ) == [(to_datetime("2025-10-29 19:00"),)]


def test_refresh_extends_imported_history_from_raw_responses(spark, tmp_path):
    (tmp_path / "job.json").write_text(to_history_line(record(1, "FAILURE")) + "\n")
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    land(
        data_dir / "job_settings.parquet",
        "job_settings",
        [{"job": "job", "server_url": "https://ci.example.net"}],
    )
    land(data_dir / "job_listings.parquet", "job_listings", [listing([1, 2])])
    land(
        data_dir / "detail_responses.parquet",
        "detail_responses",
        [response(fetch(1)), response(fetch(2))],
    )
    assert main(["import", str(tmp_path), output_dir]) == 0
    assert main(["refresh", str(data_dir), output_dir]) == 0
    assert rows(
        HistoryTable(spark, f"{output_dir}/history").records(),
        "number",
        "result",
        "origin",
    ) == [
        (1, "FAILURE", "imported"),
        (2, "SUCCESS", "collected"),
    ]


def test_archive_syncs_with_history_and_is_queryable(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    assert main(["archive", str(tmp_path), archive_dir]) == 1
    for result in ("SUCCESS", "FAILURE"):
        land(tmp_path / "build_history.parquet", "build_history", [record(1, result)])
        assert main(["archive", str(tmp_path), archive_dir]) == 0
    assert rows(
        QUERIES["latest_summary"].run(spark, archive_dir), "success", "failure"
    ) == [(0, 1)]


def test_invalid_usage_exits_with_error_message(tmp_path, caplog):
    assert main(["query", "flaky_jobs", str(tmp_path)]) == 1
    assert main(["report", str(tmp_path), "lint"]) == 1
    assert (
        "no table build_history" in caplog.text
        and "no report of the job 'lint'" in caplog.text
    )
    with pytest.raises(SystemExit):
        main(["refresh", "in", "out", "--time-zone", "Nowhere/Special"])
    with pytest.raises(SystemExit):
        main(["watch", "in", "out", "--carry-project"])
    assert (
        main(["run", write_tables(tmp_path / "in"), str(tmp_path), "lint"]) == 1
        and "no_listing" in caplog.text
    )


def test_watch_once_processes_available_files(spark, tmp_path):
    land(tmp_path / "landing", "detail_responses", [response(fetch(1))])
    assert main(["watch", f"{tmp_path}/landing", f"{tmp_path}/out", "--once"]) == 0
    assert HistoryTable(spark, f"{tmp_path}/out/history").builds().count() == 1


def test_query_accepts_parameters_as_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        build_history=[record(1, start="2020-01-01 05:30"), record(2, "UNSTABLE")],
    )
    command = [
        "query",
        "job_stats_hourly",
        data_dir,
        "--as-of",
        "2020-01-01 06:00",
        "--range-hours",
        "2",
    ]
    assert main([*command, "--strict"]) == 1
    assert main([*command, "--save", f"{tmp_path}/out"]) == 0
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "bucket") == [
        (to_datetime("2020-01-01 05:00"),)
    ]


def test_query_defaults_to_current_time_and_filters_by_job(spark, tmp_path):
    now = datetime.now(UTC).replace(tzinfo=None)
    builds = [
        record(1, start="2025-01-05"),
        record(2, start=now),
        record(1, start=now, job="other"),
    ]
    data_dir = write_tables(tmp_path / "in", build_history=builds)
    command = ["query", "status_series", data_dir, "--range-hours", "6", "--job", "job"]
    assert main([*command, "--save", f"{tmp_path}/out"]) == 0
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "job") in (
        [("job",)] * hours for hours in (5, 6)
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
