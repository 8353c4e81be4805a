"""Tests for the index of JSON Lines history files. Malformed lines are synthetic."""

from pathlib import Path

import pytest

from buildtally.jobs.collect import collect_into_files
from buildtally.jobs.file_index import update_file_index
from buildtally.sinks.history_files import HistoryFiles
from tests.support import (
    Stop,
    read_data_files,
    fetch,
    make_history_df,
    land,
    line,
    to_history_line,
    listing,
    record,
    response,
    rows,
    corrupt_files,
    stopping,
)


def as_table(spark, folder, job, numbers):
    land(
        folder / "history_lines.parquet",
        "history_lines",
        [line(to_history_line(record(n)), job) for n in numbers],
    )


def as_plain_files(spark, folder, job, numbers):
    folder.mkdir(exist_ok=True)
    (folder / f"{job}.json").write_text(
        "".join(f"{to_history_line(record(n))}\n" for n in numbers)
    )


def as_export(spark, folder, job, numbers):
    HistoryFiles(spark, str(folder)).append(
        make_history_df(spark, [record(n, job=job) for n in numbers])
    )


def write_build_numbers(folder, *numbers):
    land(folder / "job_listings.parquet", "job_listings", [listing(numbers)])
    land(
        folder / "detail_responses.parquet",
        "detail_responses",
        [response(fetch(n)) for n in numbers],
    )
    return str(folder)


def collect_ranges(index):
    return rows(index.ranges.selectExpr("job", "inline(ranges)"))


@pytest.fixture
def files(spark, tmp_path):
    return HistoryFiles(spark, str(tmp_path / "out"))


@pytest.mark.parametrize("store", [as_table, as_plain_files, as_export])
def test_index_reads_only_new_files_in_every_format(spark, tmp_path, files, store):
    data_dir = tmp_path / "in"
    store(spark, data_dir, "job", [1, 2, 2, 5])
    files.append(make_history_df(spark, [record(3)]))
    assert collect_ranges(update_file_index(files, str(data_dir))) == [
        ("job", 1, 3),
        ("job", 5, 5),
    ]

    corrupt_files(
        [*read_data_files(data_dir), *read_data_files(f"{files.folder.path}/lines")]
    )
    store(spark, data_dir, "other", [7])
    files.append(make_history_df(spark, [record(4)]))
    index = update_file_index(files, str(data_dir))
    assert collect_ranges(index) == [("job", 1, 5), ("other", 7, 7)]
    assert index.damaged_jobs.isEmpty()


def test_hidden_file_is_reread_only_when_modified(spark, tmp_path, files):
    data_dir = tmp_path / "in"
    as_plain_files(spark, data_dir, "_nightly", [1])
    update_file_index(files, str(data_dir))

    corrupt_files(data_dir.iterdir())
    as_plain_files(spark, data_dir, "job", [4])
    assert collect_ranges(update_file_index(files, str(data_dir))) == [
        ("_nightly", 1, 1),
        ("job", 4, 4),
    ]

    as_plain_files(spark, data_dir, "_nightly", [2, 3])
    assert collect_ranges(update_file_index(files, str(data_dir))) == [
        ("_nightly", 2, 3),
        ("job", 4, 4),
    ]


def test_invalid_line_counts_accumulate_across_batches(tmp_path, files):
    first, second = line("{"), line("")
    for invalid_line in (first, second):
        land(tmp_path / "in" / "history_lines.parquet", "history_lines", [invalid_line])
        index = update_file_index(files, str(tmp_path / "in"))
    assert rows(index.damaged_jobs) == [("job", 2, first["line_id"])]
    assert collect_ranges(index) == []


def test_incremental_run_backfills_gap_without_rereading_history(
    spark, tmp_path, files
):
    data_dir = tmp_path / "in"
    as_table(spark, data_dir, "job", [1, 3])
    assert rows(
        collect_into_files(files, write_build_numbers(data_dir, 3, 4)).added, "number"
    ) == [(4,)]

    corrupt_files(
        [*read_data_files(data_dir), *read_data_files(f"{files.folder.path}/lines")]
    )
    assert rows(
        collect_into_files(files, write_build_numbers(data_dir, 1, 2, 4, 5)).added,
        "number",
    ) == [(2,), (5,)]

    files_before = read_data_files(files.folder.path)
    assert collect_into_files(files, str(data_dir)).added.isEmpty()
    assert read_data_files(files.folder.path) == files_before


def test_corrupt_indexed_file_blocks_job_until_repaired(tmp_path, files):
    data_dir = tmp_path / "in"
    collect_into_files(files, write_build_numbers(data_dir, 1))
    (history_file,) = Path(files.folder.path).rglob("*.txt")
    original_text = history_file.read_text()
    history_file.with_name(f".{history_file.name}.crc").unlink()

    history_file.write_text(original_text[:20])
    result = collect_into_files(files, write_build_numbers(data_dir, 2))
    assert (rows(result.added), rows(result.damaged_jobs, "job", "invalid_lines")) == (
        [],
        [("job", 1)],
    )

    history_file.write_text(original_text)
    result = collect_into_files(files, str(data_dir))
    assert (rows(result.added, "number"), rows(result.damaged_jobs)) == ([(2,)], [])


def test_retry_after_crash_between_append_and_indexing_writes_no_duplicates(
    tmp_path, files
):
    data_dir = write_build_numbers(tmp_path / "in", 1, 2)
    with stopping(HistoryFiles, "append"), pytest.raises(Stop):
        collect_into_files(files, data_dir)
    assert collect_into_files(files, data_dir).added.isEmpty()
    assert files.lines().count() == 2
