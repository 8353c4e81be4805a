"""Tests for incremental ingestion, where each run processes only new input. Malformed payloads are synthetic."""

from datetime import date

import pytest

from buildtally.jobs import decode
from buildtally.jobs.collector import Collector
from buildtally.jobs.single_job import run_job
from buildtally.plans import collection
from buildtally.plans.collection import detail_scan, ingest_ledger, listing_scan
from buildtally.plans.runs import mixed_fleet_refresh
from buildtally.schemas import METRICS
from buildtally.sinks.history_files import HistoryFiles
from buildtally.sinks.history_table import HistoryTable
from buildtally.sinks.set_aside import Quarantine
from buildtally.sources import answers, history_lines, json_objects
from tests.support import (
    Stop,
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
    stopping,
    write_tables,
)


@pytest.fixture
def parsed(monkeypatch):
    """Capture every non-null payload passed to the JSON parser."""
    payloads = []

    def spy_parse_objects(df, json_expr, fields):
        payloads.extend(
            payload
            for (payload,) in df.selectExpr(json_expr).collect()
            if payload is not None
        )
        return json_objects.parse_objects(df, json_expr, fields)

    for module in (answers, history_lines):
        monkeypatch.setattr(module, "parse_objects", spy_parse_objects)
    return payloads


def deliver(folder, **tables):
    for name, records in tables.items():
        land(folder / f"{name}.parquet", name, records)
    return str(folder)


def setting(job, server="https://ci.example.net"):
    return {"job": job, "server_url": server, "range_hours": 72}


def fetch_on_day(day, number, result="SUCCESS"):
    return fetch(number, result, f"2025-10-0{day} 0{number}:00")


@pytest.mark.parametrize("days_at_once", [1, 14])
def test_ledger_records_every_response_outcome_without_redundant_parsing(
    spark, tmp_path, parsed, days_at_once
):
    raw_cases = [
        (response(fetch_on_day(1, 1)), "skipped", 1),
        (response(fetch_on_day(1, 2, None)), "rejected", 1),
        (response(fetch_on_day(2, 2), body="<html>"), "rejected", 2),
        (response(fetch_on_day(3, 2, "UNSTABLE")), "stored", 3),
        (response(fetch_on_day(2, 3)), "stored", 2),
        (response(fetch_on_day(3, 3)), "skipped", 3),
        (response(fetch_on_day(1, 4)), "duplicate", 3),
        (response(fetch_on_day(2, 5)), "pending", None),
    ]
    decoded_cases = [
        (fetch_on_day(2, 4, "FAILURE"), "stored", 3),
        (fetch_on_day(3, 3, None), "skipped", 3),
    ]
    listings = [
        listing([1, 2, 3, 6], time="2025-10-01"),
        listing([1], every=[4], time="2025-10-03"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        build_history=[record(1)],
        job_listings=listings * 2,
        detail_responses=[row for row, *_ in raw_cases] * 2,
        build_details=[row for row, *_ in decoded_cases] * 2,
    )
    ledger_df = ingest_ledger(spark, data_dir, str(tmp_path), days_at_once=days_at_once)
    assert rows(ledger_df, "source", "answer_id", "fate", "settled_day") == [
        (source, row[id_column], outcome, day and date(2025, 10, day))
        for source, id_column, cases in (
            ("decoded", "fetch_id", decoded_cases),
            ("raw", "response_id", raw_cases),
        )
        for row, outcome, day in cases
    ]
    expected_parsed = [
        *listings,
        *(row for row, outcome, _ in raw_cases if outcome != "skipped"),
    ]
    assert sorted(parsed) == sorted(row["body"] for row in expected_parsed)

    history = HistoryTable(spark, f"{tmp_path}/history")
    quarantine = Quarantine(spark, f"{tmp_path}/history")
    assert rows(history.records(), "number", "result") == [
        (2, "UNSTABLE"),
        (3, "SUCCESS"),
        (4, "FAILURE"),
    ]
    assert [
        rows(Collector(history).table(name), "number")
        for name in ("pending", "awaited")
    ] == [[(5,)], [(6,)]]
    assert rows(quarantine.read("answers"), "reason", "body") == [
        ("malformed", "<html>")
    ]
    assert rows(quarantine.read("fetches"), "reason") == [("unfinished",)]


def test_ledger_records_responses_once_despite_crash_rerun_and_late_or_duplicate_rows(
    spark, tmp_path
):
    late = fetch_on_day(1, 3)
    first = fetch_on_day(1, 1)
    second = fetch_on_day(2, 2)
    output_dir = str(tmp_path / "out")
    listings = [listing([1, 2, 3], time="2025-10-01")]
    data_dir = deliver(
        tmp_path / "in", job_listings=listings, build_details=[first, second]
    )
    ingest_ledger(spark, data_dir, output_dir, until=date(2025, 10, 1))
    with stopping(HistoryTable, "write_new"), pytest.raises(Stop):
        ingest_ledger(spark, data_dir, output_dir)
    assert rows(ingest_ledger(spark, data_dir, output_dir), "number", "fate") == [
        (1, "stored"),
        (2, "stored"),
    ]

    files_before = read_data_files(output_dir)
    ingest_ledger(spark, data_dir, output_dir)
    assert read_data_files(output_dir) == files_before

    ledger_df = ingest_ledger(
        spark, deliver(tmp_path / "in", build_details=[late, first]), output_dir
    )
    expected = [
        (number, "stored", date(2025, 10, day))
        for number, day in ((1, 1), (2, 2), (3, 2))
    ]
    assert rows(ledger_df, "number", "fate", "settled_day") == expected


def test_incremental_refresh_skips_processed_files_and_matches_full_refresh(
    spark, tmp_path, parsed
):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    first_batch = {
        "job_settings": [setting("job")],
        "build_history": [
            record(number, start="2025-01-05") for number in range(10, 500)
        ]
        + [record(500)],
        "history_lines": [line(to_history_line(record(1, agent="b")))],
        "job_listings": [listing([2, 501])],
        "build_details": [fetch(501)],
        "detail_responses": [response(fetch(502, "FAILURE"))],
    }
    second_batch = {
        "job_listings": [listing([502])],
        "detail_responses": [
            response(fetch(2, "ABORTED")),
            response(fetch(501, "FAILURE")),
        ],
    }
    mixed_fleet_refresh(spark, deliver(data_dir, **first_batch), str(output_dir))

    corrupt_files(
        path for path in data_dir.glob("*/*") if path.parent.stem != "job_settings"
    )
    parsed.clear()
    incremental_df = mixed_fleet_refresh(
        spark, deliver(data_dir, **second_batch), str(output_dir)
    )
    assert sorted(parsed) == sorted(
        records[0]["body"] for records in second_batch.values()
    )
    assert set(rows(incremental_df, "status", "stored", "added")) == {
        ("reported", 493, 2)
    }

    full_data_dir = write_tables(
        tmp_path / "whole",
        **{
            name: records + second_batch.get(name, [])
            for name, records in first_batch.items()
        },
    )
    columns = ("agent", "bucket", *METRICS)
    assert rows(incremental_df, *columns) == rows(
        mixed_fleet_refresh(spark, full_data_dir), *columns
    )


def test_blocked_jobs_catch_up_after_repair_and_parse_only_repaired_line(
    spark, tmp_path, parsed
):
    jobs = ["damaged", "unconfigured"]
    output_dir = str(tmp_path / "out")
    corrupt_line = line("{", "damaged")
    tables = {
        "job_settings": [setting("damaged"), setting("unconfigured", server=None)],
        "history_lines": [corrupt_line, line(to_history_line(record(2)), "damaged")],
        "job_listings": [listing([3], job=job) for job in jobs],
        "detail_responses": [response(fetch(3, job=job)) for job in jobs],
    }
    mixed_fleet_refresh(spark, write_tables(tmp_path / "first", **tables), output_dir)
    assert HistoryTable(spark, f"{output_dir}/history").records().isEmpty()

    parsed.clear()
    corrupt_line["line"], tables["job_settings"] = to_history_line(record(1)), [
        setting(job) for job in jobs
    ]
    repaired_df = mixed_fleet_refresh(
        spark, write_tables(tmp_path / "second", **tables), output_dir
    )
    assert set(rows(repaired_df, "job", "stored", "added")) == {
        ("damaged", 2, 1),
        ("unconfigured", 0, 1),
    }
    assert parsed == [corrupt_line["line"]]


def test_incremental_scan_adds_only_new_responses(spark, tmp_path, parsed):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    listings = [listing([1]), listing([1, 2])]
    responses = [response(fetch(1)), response(fetch(2), body="{")]
    deliver(data_dir, job_listings=listings[:1], detail_responses=responses[:1])
    for scan in (listing_scan, detail_scan):
        scan(spark, str(data_dir), output_dir)

    corrupt_files(data_dir.glob("*/*"))
    parsed.clear()
    deliver(data_dir, job_listings=listings, detail_responses=responses)
    assert rows(
        listing_scan(spark, str(data_dir), output_dir), "number", "listings"
    ) == [(1, 2), (2, 1)]
    assert rows(detail_scan(spark, str(data_dir), output_dir), "number", "status") == [
        (1, "ok"),
        (2, "malformed"),
    ]
    assert parsed == [listings[1]["body"], "{"]


def in_table(spark, out):
    return HistoryTable(spark, f"{out}/history").records()


def in_files(spark, out):
    return history_lines.decode_lines(
        HistoryFiles(spark, f"{out}/history_files").lines()
    )


def one_job(spark, tables, out):
    run_job(spark, tables, out, "job")


@pytest.mark.parametrize(
    ("run", "stored"),
    [
        (collection.ingest_incremental, in_table),
        (collection.ingest_resume, in_table),
        (collection.ingest_history_files, in_files),
        (one_job, in_files),
    ],
)
def test_collectors_join_new_and_earlier_input_without_rereading_files(
    spark, tmp_path, parsed, run, stored
):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    responses = [
        response(fetch(1)),
        response(fetch(2, None)),
        response(fetch(3, "ABORTED")),
        response(fetch(4)),
    ]
    run(
        spark,
        deliver(data_dir, job_listings=[listing([1, 2])], detail_responses=responses),
        output_dir,
    )
    assert rows(stored(spark, output_dir), "number") == [(1,)]

    corrupt_files(data_dir.glob("*/*"))
    parsed.clear()
    new_listing = listing([3])
    finished_response = response(fetch(2, "FAILURE"))
    run(
        spark,
        deliver(
            data_dir, job_listings=[new_listing], detail_responses=[finished_response]
        ),
        output_dir,
    )
    assert sorted(
        payload for payload in parsed if "start_time" not in payload
    ) == sorted([new_listing["body"], finished_response["body"]])
    assert rows(stored(spark, output_dir), "number", "result") == [
        (1, "SUCCESS"),
        (2, "FAILURE"),
        (3, "ABORTED"),
    ]


def test_deleted_listing_is_removed_from_index(spark, tmp_path):
    retained_listing = listing([1])
    deleted_listing = listing([64])
    output_dir = str(tmp_path / "out")
    for listings, expected_words in (
        ([retained_listing, deleted_listing], [(0,), (1,)]),
        ([retained_listing], [(0,)]),
    ):
        data_dir = write_tables(tmp_path / "in", job_listings=listings)
        assert (
            rows(decode.store_listed_numbers(spark, data_dir, output_dir), "word")
            == expected_words
        )


def test_decoded_listings_are_compacted_at_batch_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(decode, "MOST_BATCHES", 2)
    for number in range(3):
        listings_df = decode.store_listings(
            spark,
            deliver(tmp_path, job_listings=[listing([number])]),
            f"{tmp_path}/out",
        )
    assert rows(listings_df, "latest_numbers") == [([number],) for number in range(3)]
    assert (
        len({path.partition("/status=")[0] for path in listings_df.inputFiles()}) == 1
    )
