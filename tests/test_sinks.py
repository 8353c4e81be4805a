"""Tests for sinks: atomic commits, writer locking and partition pruning."""

import os
import socket
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from buildtally.errors import FolderBusyError
from buildtally.jobs.publish import publish_reports
from buildtally.operators.timeseries import ReportRange
from buildtally.schemas import BUILD_KEY, BUILD_RECORD, REPORT_TABLES, select_fields
from buildtally.sinks import history_files, history_table, report_store
from buildtally.sinks.batches import BatchFolder
from buildtally.sinks.folders import Folder
from buildtally.sinks.history_files import HistoryFiles
from buildtally.sinks.history_table import HistoryTable
from buildtally.sinks.keyed_table import KeyedTable
from buildtally.sinks.layout import read_by_job, choose_shard_count, write_by_job
from buildtally.sinks.lock import writer_lock
from buildtally.sinks.report_store import ReportStore
from buildtally.sources.history_lines import decode_lines, get_valid_records
from tests.odd_tables import JOBS
from tests.support import (
    Stop,
    to_datetime,
    read_data_files,
    make_history_df,
    record,
    rows,
    stopping,
)


def test_table_lists_only_committed_batches_since_last_replace(spark, tmp_path):
    path = str(tmp_path / "with, comma")
    folder = BatchFolder(spark, path)
    with folder.batch() as first:
        first.extend("log")
        first.extend("state")
        first.notes["reached"] = "a/b.c"
        assert BatchFolder(spark, path).batches("log") == []
    with pytest.raises(Stop), folder.batch() as aborted:
        aborted.replace("log")
        aborted.notes["reached"] = "further"
        raise Stop
    with folder.batch() as third:
        third.extend("log")
        third.replace("state")
    tables = {"log": [first.number, third.number], "state": [third.number]}
    assert BatchFolder(spark, path).marker() == (2, tables, {"reached": "a/b.c"})
    assert first.number < aborted.number < third.number


def test_lock_serializes_concurrent_writers(spark, tmp_path):
    def hold_lock(_):
        with writer_lock(Folder(spark, str(tmp_path))):
            acquired_at = time.monotonic()
            time.sleep(0.2)
            return acquired_at, time.monotonic()

    with ThreadPoolExecutor(4) as pool:
        intervals = sorted(pool.map(hold_lock, range(4)))
    assert all(
        earlier[1] <= later[0] for earlier, later in zip(intervals, intervals[1:])
    )
    assert os.listdir(tmp_path / "_writers") == []


def test_lock_acquisition_times_out_while_lock_is_held(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with writer_lock(folder), pytest.raises(FolderBusyError), writer_lock(
        folder, patience=1
    ):
        pass


def test_stale_lock_is_ignored_immediately_if_local_and_after_expiry_if_remote(
    spark, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    lock_dir = tmp_path / "_writers"
    local_lock, remote_lock = (
        lock_dir / f"run.{2**31}.{host}" for host in (socket.gethostname(), "elsewhere")
    )
    lock_dir.mkdir()
    local_lock.touch()
    with writer_lock(folder, patience=0):
        remote_lock.touch()
    with writer_lock(folder, lifetime=1, patience=30):
        assert time.time() - remote_lock.stat().st_mtime >= 0.99
    assert set(lock_dir.iterdir()) == {local_lock, remote_lock}


def test_writer_with_expired_lock_cannot_commit_after_successor(spark, tmp_path):
    with pytest.raises(FolderBusyError, match="meantime"), BatchFolder(
        spark, str(tmp_path)
    ).batch() as stalled:
        stalled.notes["writer"] = "stalled"
        for lock in (tmp_path / "_writers").iterdir():
            os.utime(lock, (1, 1))
        with BatchFolder(spark, str(tmp_path)).batch() as successor:
            successor.notes["writer"] = "successor"
    assert BatchFolder(spark, str(tmp_path)).note("writer") == "successor"


def test_history_append_is_insert_only_and_idempotent(spark, tmp_path):
    history = HistoryTable(
        spark,
        str(tmp_path),
        base=make_history_df(spark, [record(1, "ABORTED"), record(1, "FAILURE")]),
    )
    assert rows(
        history.append(make_history_df(spark, [record(1), record(2)])), "number"
    ) == [(2,)]

    files_before = read_data_files(tmp_path)
    assert history.append(make_history_df(spark, [record(2, "FAILURE")])).isEmpty()
    assert (read_data_files(tmp_path), history.folder.marker().number) == (
        files_before,
        1,
    )
    assert rows(history.builds("job"), "number", "result") == [
        (1, "FAILURE"),
        (2, "SUCCESS"),
    ]


def test_late_arriving_base_record_is_deduplicated(spark, tmp_path):
    HistoryTable(spark, str(tmp_path)).append(make_history_df(spark, [record(1)]))
    history = HistoryTable(
        spark,
        str(tmp_path),
        base=make_history_df(spark, [record(1, "FAILURE"), record(2, "FAILURE")]),
    )
    assert rows(history.builds(), "number", "result") == [
        (1, "SUCCESS"),
        (2, "FAILURE"),
    ]


def test_interrupted_append_or_compaction_leaves_history_unchanged(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path))
    records = make_history_df(spark, [record(1), record(2)])
    with stopping(history_table, "write_by_job"), pytest.raises(Stop):
        history.append(records)
    assert history.builds().isEmpty()

    history.append(records.filter("number = 1"))
    history.append(records)
    with stopping(history_table, "write_by_job"), pytest.raises(Stop):
        history.compact()
    assert rows(history.builds(), "number") == [(1,), (2,)]

    history.compact()
    assert (
        rows(history.builds(), "number"),
        len(history.folder.batches("records")),
    ) == ([(1,), (2,)], 1)


def test_concurrent_appends_do_not_duplicate_builds(spark, tmp_path):
    records = make_history_df(spark, [record(1), record(2)])
    with ThreadPoolExecutor(3) as pool:
        insert_counts = list(
            pool.map(
                lambda _: HistoryTable(spark, str(tmp_path)).append(records).count(),
                range(3),
            )
        )
    assert sorted(insert_counts) == [0, 0, 2]


def test_single_job_read_prunes_other_shards(spark, tmp_path):
    builds = make_history_df(
        spark, [record(n, job=f"job{j}") for j in range(40) for n in range(3)]
    ).select(*BUILD_KEY)
    write_by_job(
        builds.repartition(5, "job"),
        f"{tmp_path}/table",
        ["number"],
        shards=8,
        clustered=True,
    )
    saved_df = read_by_job(spark, f"{tmp_path}/table", BUILD_KEY)
    (job_file,) = {
        row[0]
        for row in saved_df.filter("job = 'job7'")
        .selectExpr("input_file_name()")
        .collect()
    }
    other_files = [
        path
        for path in tmp_path.glob("table/shard=*/*.parquet")
        if not job_file.endswith(str(path))
    ]
    assert len({path.parent for path in other_files}) == len(other_files) == 7
    for path in other_files:
        path.write_bytes(b"deliberately unreadable, made up for the test")
    assert rows(read_by_job(spark, f"{tmp_path}/table", BUILD_KEY, "job7")) == [
        ("job7", n) for n in range(3)
    ]


def test_shard_count_scales_with_row_count():
    assert [
        choose_shard_count(count) for count in (0, 2_000_000, 2_000_001, 10**9, 10**13)
    ] == [1, 1, 2, 512, 4096]


def test_history_files_partition_by_job_and_split_large_jobs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history_files, "_BUILDS_PER_FILE", 10)
    large_job_records = [record(n, job="large", project="large") for n in range(100)]
    records = make_history_df(
        spark,
        [record(1, job=job, project=job) for job in set(JOBS)] + large_job_records,
    )
    files = HistoryFiles(spark, str(tmp_path))
    files.append(records)

    assert rows(get_valid_records(decode_lines(files.lines())), *BUILD_RECORD) == rows(
        records, *BUILD_RECORD
    )
    assert len(list(tmp_path.glob("lines/*/*/file=*"))) == len(set(JOBS)) + 1
    assert len(list(tmp_path.glob("lines/*/*/file=large.json/part-*"))) > 1


def test_keyed_table_replaces_only_upserted_keys(spark, tmp_path):
    schema = select_fields(BUILD_RECORD, "job", "number")
    table = KeyedTable(spark, str(tmp_path), schema, ["job"])

    def make_builds_df(*pairs):
        return make_history_df(
            spark, [record(number, job=job) for job, number in pairs]
        ).select(*schema)

    table.upsert(make_builds_df(("kept", 1), ("replaced", 1), ("replaced", 2)))
    table.upsert(make_builds_df(("replaced", 3)))
    table.insert(make_builds_df(("kept", 4)))
    assert rows(table.read()) == [("kept", 1), ("replaced", 3)]
    table.compact()
    assert rows(table.changes(), *schema) == [("kept", 1), ("replaced", 3)]


def test_report_publishing_is_atomic(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    old_time = to_datetime("2025-09-02")
    new_time = to_datetime("2025-10-30")
    builds = make_history_df(
        spark, [record(1, start=old_time, job=job) for job in ("idle", "busy", "other")]
    )
    publish_reports(store, builds, ReportRange(old_time))

    def read_snapshot():
        return {name: rows(table) for name, table in store.read().items()}

    def republish():
        new_builds = make_history_df(
            spark, [record(2, "FAILURE", new_time, job="busy")]
        )
        publish_reports(
            store,
            new_builds,
            ReportRange(new_time),
            builds.select("job").filter("job <> 'other'"),
        )

    before = read_snapshot()
    files = read_data_files(tmp_path)
    assert all(len(before[name]) == 3 for name in REPORT_TABLES)
    with stopping(report_store, "write_by_job", on_call=3, after=False), pytest.raises(
        Stop
    ):
        republish()
    assert read_snapshot() == before

    republish()
    after = read_snapshot()
    assert rows(store.table("header"), "job", "generated_at") == [
        ("busy", new_time),
        ("idle", new_time),
        ("other", old_time),
    ]
    assert all(
        [row[0] for row in after[name]] == ["busy", "other"]
        for name in REPORT_TABLES
        if name != "header"
    )
    assert files.items() <= read_data_files(tmp_path).items()

    republish()
    store.compact()
    assert read_snapshot() == after
    assert rows(store.table("summary", job="busy")) == [
        ("busy", new_time, 0, 1, 0.0, 100.0)
    ]
