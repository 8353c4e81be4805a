"""Tests for history files on a mounted filesystem, which tasks write and read back without a directory listing."""

from buildtally.sinks import mounted_files
from buildtally.sinks.folders import Folder
from buildtally.sinks.history_files import HistoryFiles
from buildtally.sinks.mounted_files import read_lines, write_lines
from buildtally.workspace import SHUFFLE_PARTITIONS
from tests.odd_tables import JOBS
from tests.support import make_history_df, record, rows


def test_export_read_partition_count_does_not_grow_with_job_count(spark, tmp_path):
    jobs = [f"job-{n:03d}" for n in range(600)]
    exported_df = HistoryFiles(spark, str(tmp_path)).replace(
        make_history_df(spark, [record(1, job=job) for job in jobs])
    )
    assert exported_df.rdd.getNumPartitions() <= int(spark.conf.get(SHUFFLE_PARTITIONS))
    assert rows(exported_df, "file_name") == [(f"{job}.json",) for job in jobs]


def test_mounted_and_remote_storage_contain_same_lines(spark, tmp_path, monkeypatch):
    jobs = {*JOBS, "", "../up", "构" * 100, "x" * 235, "x" * 236}
    records_df = make_history_df(
        spark, [record(n, job=job, project="a\r\nb ") for job in jobs for n in (1, 2)]
    )
    mounted_history = HistoryFiles(spark, f"{tmp_path}/mounted 100%")
    lines = rows(mounted_history.append(records_df), "file_name", "line")
    assert [name for name, _ in lines] == sorted([f"{job}.json" for job in jobs] * 2)
    assert rows(mounted_history.lines(), "file_name", "line") == lines
    assert mounted_history.lines("构" * 100).count() == 2

    monkeypatch.setattr(Folder, "mounted_path", lambda _: None)
    assert (
        rows(
            HistoryFiles(spark, f"{tmp_path}/store").append(records_df),
            "file_name",
            "line",
        )
        == lines
    )


def test_chunked_read_of_rewritten_file_returns_each_line_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(mounted_files, "_BYTES_AT_ONCE", 10_001)
    lines_df = spark.range(25_000, numPartitions=1).selectExpr(
        "string(id div 15000) AS folder", "'ü' || id AS line"
    )
    write_lines(lines_df, str(tmp_path))
    files_df = write_lines(lines_df, str(tmp_path)).selectExpr(
        "path", "left(path, 1) AS folder"
    )
    assert rows(read_lines(files_df, str(tmp_path))) == rows(lines_df)
    assert (
        sorted(path.name for path in tmp_path.glob("*/*"))
        == [".part-00000.txt.crc"] * 2 + ["part-00000.txt"] * 2
    )
