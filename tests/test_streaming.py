"""Tests for incremental streaming output and recovery from failures between micro-batch write and commit."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from buildtally.errors import BuildtallyError
from buildtally.operators.records import RecordRules
from buildtally.plans import streams
from buildtally.plans.catalog import QUERIES
from buildtally.plans.streams import (
    STREAM_BUILD_STATUS_SQL,
    stream_counts_lateness_limit,
)
from buildtally.schemas import INPUT_TABLES
from buildtally.sinks import keyed_table
from buildtally.streaming import collection, restating
from buildtally.streaming.collection import (
    LiveBuildStatus,
    LiveIngest,
    LiveListedDetails,
    LiveRefresh,
)
from buildtally.streaming.copies import deduplicate_within_batches
from buildtally.streaming.counting import LiveHourlyCounts
from buildtally.streaming.landing import backfill, read_landing_stream
from buildtally.streaming.restating import LiveAgentAlerts, LiveBrokenJobs, LiveStats
from tests.support import (
    assert_same_rows,
    to_datetime,
    connect_duckdb,
    fetch,
    make_history_df,
    land,
    listing,
    record,
    response,
    rows,
    stopping,
    write_tables,
)


class StreamHarness:
    """Writes input rows to a streaming job's landing directories and runs the job."""

    def __init__(self, job, *tables):
        self.job = job
        self.folders = {table: f"{job.path}/inbox/{table}" for table in tables}

    def land(self, *batches):
        for (table, landing_dir), batch in zip(
            self.folders.items(), batches, strict=True
        ):
            land(landing_dir, table, batch)
        return [
            read_landing_stream(self.job.spark, landing_dir, table)
            for table, landing_dir in self.folders.items()
        ]

    def deliver(self, *batches, stop=None):
        input_streams = self.land(*batches)
        if stop:
            with stop, pytest.raises(StreamingQueryException, match="Stop"):
                self.job.run_once(*input_streams)
        self.job.run_once(*input_streams)
        return self.job.read()

    def deliver_with_stop(self, *batches):
        return self.deliver(*batches, stop=stopping(self.job, "apply"))


def test_build_first_seen_running_is_stored_once(spark, tmp_path):
    harness = StreamHarness(
        LiveIngest(spark, str(tmp_path), make_history_df(spark, [record(1)])),
        "build_details",
    )
    assert rows(
        harness.deliver([fetch(1), fetch(2, result=None), fetch(3)]), "number"
    ) == [(3,)]
    stored_df = harness.deliver_with_stop(
        [fetch(2, "FAILURE", "2001-01-01"), fetch(2), fetch(3, "ABORTED")]
    )
    assert rows(stored_df, "number", "result") == [(2, "FAILURE"), (3, "SUCCESS")]


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    job = LiveIngest(spark, str(tmp_path))
    harness = StreamHarness(job, "build_details")
    query = job.start(*harness.land([fetch(1)]), every="1 second")
    try:
        query.processAllAvailable()
        harness.land([fetch(2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.read(), "number") == [(1,), (2,)]


def test_reports_recover_from_failure_between_write_and_publish(spark, tmp_path):
    job = LiveRefresh(spark, str(tmp_path), clock=lambda: to_datetime("2025-10-30"))
    harness = StreamHarness(job, "detail_responses")
    harness.deliver([response(fetch(1)), response(fetch(1, job="other"))])

    # The truncated response body is synthetic test data.
    responses = [
        response(fetch(2, "FAILURE")),
        response(fetch(3, "UNSTABLE")),
        response(fetch(4), body='{"res'),
    ]
    report_df = harness.deliver(
        responses, stop=stopping(collection, "publish_histogram", after=False)
    )
    assert rows(report_df, "job", "success", "failure") == [
        ("job", 1, 1),
        ("other", 1, 0),
    ]
    assert rows(job.history.builds("job"), "number") == [(1,), (2,), (3,)]
    assert rows(job.rejected.read(), "number", "status", "body") == [
        (4, "malformed", '{"res')
    ]


def test_finished_build_never_reverts_to_running(spark, tmp_path):
    harness = StreamHarness(LiveBuildStatus(spark, str(tmp_path)), "build_details")
    running = fetch(1, None)
    failed = fetch(1, "FAILURE")
    succeeded = fetch(1)
    running_again = fetch(1, None)
    columns = ("state", "result", "fetches")
    assert rows(harness.deliver([running]), *columns) == [("running", None, 1)]
    assert rows(harness.deliver_with_stop([succeeded, running]), *columns) == [
        ("finished", "SUCCESS", 2)
    ]
    assert rows(harness.deliver([running_again, failed]), *columns) == [
        ("finished", "FAILURE", 4)
    ]


def test_deduplicates_within_batches_before_shuffle(spark):
    fetches_df = spark.range(30_000, numPartitions=3).selectExpr(
        "id % 2 AS fetch_id", "string(NULL) AS result"
    )
    assert (
        rows(deduplicate_within_batches(fetches_df))
        == [(0, None)] * 3 + [(1, None)] * 3
    )


def test_join_emits_each_build_once_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamHarness(
        LiveListedDetails(spark, str(tmp_path)), "job_listings", "build_details"
    )
    late_listing = listing([1])
    first_listing = listing([1, 3])
    second_listing = listing([1, 2, 3])
    detail = fetch(1)
    assert harness.deliver([first_listing], [fetch(2), fetch(3, result=None)]).isEmpty()
    expected = [(1, first_listing["listing_id"]), (2, second_listing["listing_id"])]
    assert (
        rows(
            harness.deliver_with_stop([second_listing], [detail]),
            "number",
            "listing_id",
        )
        == expected
    )
    result_df = harness.deliver(
        [second_listing, listing([1, 2]), late_listing], [detail, fetch(2), fetch(3)]
    )
    assert rows(result_df, "number", "listing_id") == [
        *expected,
        (3, first_listing["listing_id"]),
    ]


def test_moving_record_to_another_day_updates_stats_for_both_days(spark, tmp_path):
    job = LiveStats(spark, str(tmp_path))
    harness = StreamHarness(job, "build_history")
    harness.deliver(
        [
            record(1, start="2025-01-05"),
            record(2),
            record(3),
            record(4, start="2025-06-01"),
        ]
    )
    updates = [record(1, "FAILURE"), record(3, "UNSTABLE")]
    stats_df = harness.deliver(updates, stop=stopping(job.table, "upsert", after=False))
    assert rows(stats_df, "bucket", "success", "failure") == [
        (to_datetime("2025-06-01"), 1, 0),
        (to_datetime("2025-10-29"), 1, 1),
    ]


def test_superseded_duration_is_retracted_once_when_batch_is_replayed(spark, tmp_path):
    harness = StreamHarness(LiveStats(spark, str(tmp_path)), "build_history")
    stale_record = record(2, seconds=9999)
    harness.deliver(
        [record(1, seconds=6000), record(2, seconds=60), record(3, seconds=60)]
    )
    stats_df = harness.deliver_with_stop(
        [stale_record, *(record(1, seconds=seconds) for seconds in range(100, 181))]
    )
    columns = (
        "success",
        "duration_sec_max",
        "success_duration_min_50th",
        "success_duration_min_90th",
    )
    assert rows(stats_df, *columns) == [(3, 180, 1.0, 2.6)]
    assert {path.name for path in tmp_path.iterdir()} == {"inbox", "_stream", "stats"}


def test_backfill_reads_batches_in_id_order_in_a_single_query(
    spark, tmp_path, monkeypatch
):
    fetches = [fetch(number) for number in range(40)]
    batches = []
    job = LiveIngest(spark, f"{tmp_path}/out")

    def capture_batch(batch_df, batch_id):
        (query,) = spark.streams.active
        batches.append((query.runId, rows(batch_df, "number")))

    monkeypatch.setattr(job, "apply", capture_batch)
    backfill(
        job,
        write_tables(tmp_path / "in", build_details=fetches[::-1]),
        "build_details",
        min_batches=4,
    )
    run_ids, numbers = zip(*batches)
    assert (len(run_ids), len(set(run_ids))) == (4, 1) and sum(numbers, []) == [
        (number,) for number in range(40)
    ]


def test_broken_jobs_use_start_time_not_arrival_order_across_compactions(
    spark, tmp_path, monkeypatch
):
    for module in (restating, keyed_table):
        monkeypatch.setattr(module, "MOST_BATCHES", 2)
    harness = StreamHarness(LiveBrokenJobs(spark, str(tmp_path)), "build_history")
    failures = [record(day, "FAILURE", f"2025-10-0{day}") for day in (1, 3, 4)]
    assert rows(harness.deliver(failures)) == [
        ("job", 3, to_datetime("2025-10-01"), None)
    ]
    assert rows(harness.deliver_with_stop([record(2, start="2025-10-03")])) == [
        ("job", 2, to_datetime("2025-10-03"), 2)
    ]
    assert harness.deliver([record(4, start="2025-10-04")]).isEmpty()


def test_alert_spanning_midnight_is_raised_and_retracted(spark, tmp_path):
    harness = StreamHarness(LiveAgentAlerts(spark, str(tmp_path)), "build_history")
    start_times = ["2025-10-28 23:00", "2025-10-29 00:30", "2025-10-29 03:59:59"]
    failures = [
        record(1, "FAILURE", start, job=job) for start, job in zip(start_times, "xyz")
    ]
    assert rows(harness.deliver(failures)) == [
        ("a", to_datetime(f"2025-10-28 {hour}:00"), 0, 3, 3) for hour in (22, 23)
    ]
    assert harness.deliver_with_stop(
        [record(1, "FAILURE", start_times[2], job="z", agent=None)]
    ).isEmpty()


def test_watermark_drops_late_rows_and_evicts_state(spark, tmp_path):
    job = LiveHourlyCounts(spark, str(tmp_path), lateness_hours=5)
    harness = StreamHarness(job, "build_history")
    max_event_time = to_datetime("2025-03-09 07:30")
    first_batch = [
        record(n, start=max_event_time - timedelta(days=n)) for n in range(10)
    ]
    harness.deliver(first_batch)

    within_watermark = record(
        10, "FAILURE", max_event_time - timedelta(hours=5, seconds=-1)
    )
    counts_df = harness.deliver_with_stop(
        [
            *first_batch,
            within_watermark,
            record(11, start=max_event_time - timedelta(days=1)),
        ]
    )
    expected = [
        (max_event_time.replace(minute=0) - timedelta(days=n), 1, 0) for n in range(10)
    ]
    assert rows(counts_df, "bucket", "success", "failure") == sorted(
        [*expected, (to_datetime("2025-03-09 02:00"), 0, 1)]
    )
    for operator_id in (0, 1):
        assert (
            spark.read.load(
                f"{job.path}/_stream", "statestore", operatorId=operator_id
            ).count()
            == 2
        )


def test_hourly_counts_are_bounded_by_counts_without_and_with_late_rows(
    spark, sample_dir
):
    bounds = connect_duckdb(sample_dir).execute("""
        SELECT job, date_trunc('hour', start_time), result,
            count(DISTINCT (number, start_time)) FILTER (late IS NOT TRUE), count(DISTINCT (number, start_time))
        FROM (SELECT *, start_time <= max(start_time) OVER (ORDER BY line_id) - INTERVAL 72 HOUR AS late
              FROM build_history)
        WHERE result IN ('SUCCESS', 'FAILURE', 'ABORTED') GROUP BY ALL""")
    actual_counts = {
        (job, bucket, result): count
        for job, bucket, *counts in rows(
            stream_counts_lateness_limit(spark, sample_dir)
        )
        for result, count in zip(("SUCCESS", "FAILURE", "ABORTED"), counts)
        if count
    }
    assert all(
        lower <= actual_counts.pop(tuple(key), 0) <= upper
        for *key, lower, upper in bounds.fetchall()
    )
    assert actual_counts == {}


def test_interrupted_backfill_resumes_from_checkpoint(spark, odd_dir, tmp_path):
    job = LiveBuildStatus(spark, str(tmp_path))
    with stopping(job, "apply", on_call=2), pytest.raises(StreamingQueryException):
        backfill(job, odd_dir, "build_details")
    resumed_df = backfill(
        LiveBuildStatus(spark, str(tmp_path)), odd_dir, "build_details"
    )
    assert_same_rows(
        rows(resumed_df),
        connect_duckdb(odd_dir).execute(STREAM_BUILD_STATUS_SQL).fetchall(),
    )


def test_stream_queries_process_new_rows_on_rerun(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "backfill", partial(backfill, min_batches=1))
    initial_rows = {}
    for name in INPUT_TABLES:
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        initial_rows[name] = table.sort_by(table.column_names[0]).to_pylist()[
            : len(table) // 2
        ]
    first_half_dir = write_tables(tmp_path / "in", **initial_rows)
    # Ingestion uses the history as initial state rather than as a stream, so it needs the full table.
    initial_rows["build_history"] = pq.read_table(
        f"{odd_dir}/build_history.parquet"
    ).to_pylist()
    input_dir_overrides = {
        "stream_ingest": write_tables(tmp_path / "whole-history", **initial_rows)
    }

    def run_twice(name):
        QUERIES[name].run(
            spark, input_dir_overrides.get(name, first_half_dir), str(tmp_path / name)
        )
        return rows(QUERIES[name].run(spark, odd_dir, str(tmp_path / name)))

    query_names = [
        name
        for name, query in QUERIES.items()
        if name.startswith("stream_") and query.sql
    ]
    with ThreadPoolExecutor(4) as pool:
        for name, actual in zip(query_names, pool.map(run_twice, query_names)):
            assert_same_rows(
                actual, connect_duckdb(odd_dir).execute(QUERIES[name].sql).fetchall()
            )


def test_backfill_rerun_loads_late_lower_id_without_duplicates(spark, tmp_path):
    late_record = record(1, "FAILURE")
    initial_record = record(2)
    output_dir = f"{tmp_path}/out"
    stream_counts_lateness_limit(
        spark,
        write_tables(tmp_path / "first", build_history=[initial_record]),
        output_dir,
    )
    counts_df = stream_counts_lateness_limit(
        spark,
        write_tables(tmp_path / "both", build_history=[late_record, initial_record]),
        output_dir,
    )
    assert rows(counts_df, "success", "failure") == [(1, 1)]
    assert (
        spark.read.parquet(f"{output_dir}/landing", recursiveFileLookup=True).count()
        == 2
    )


def test_stream_rejects_carry_project_rule(spark, tmp_path):
    with pytest.raises(BuildtallyError, match="carry"):
        LiveRefresh(spark, str(tmp_path), rules=RecordRules(carry_project=True))
