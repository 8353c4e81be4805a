"""Index a JSON Lines history so that a collector can look up its contents without reparsing the files.

The index holds the stored build numbers as ranges, and the jobs that have invalid lines. Unchanged files that are
already indexed are skipped. If an indexed file changes, e.g. after corruption or a repair, the index is rebuilt.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from buildtally.operators.frames import summarize
from buildtally.operators.number_ranges import NUMBER_RANGES, build_range_index
from buildtally.sinks.batches import Batch, BatchFolder
from buildtally.sinks.history_files import HistoryFiles
from buildtally.sources.history_lines import decode_lines
from buildtally.sources.tables import line_changes, read_history_lines
from buildtally.workspace import checkpoint, run_concurrently

_RANGES, _DAMAGE = "ranges", "damaged_jobs"
_CORRUPT_JOB_SCHEMA = {
    "job": "string",
    "invalid_lines": "bigint",
    "first_bad_line_id": "bigint",
}


class FileIndex(NamedTuple):
    """Build number ranges of all valid lines, plus the invalid line count and first invalid line per corrupt job.

    The history is append-only for as long as `version` is unchanged.
    """

    ranges: DataFrame
    damaged_jobs: DataFrame
    version: str


def update_file_index(history_files: HistoryFiles, input_dir: str) -> FileIndex:
    """Update and return the index of `history_files` and the input folder's history lines that they extend."""
    spark = history_files.folder.spark
    folder = BatchFolder(spark, f"{history_files.folder.path}/index")
    with history_files.folder.exclusive(), folder.exclusive():
        input_changes, output_changes = run_concurrently(
            spark,
            partial(line_changes, spark, input_dir, folder.note("earlier")),
            partial(history_files.changes, folder.note("own")),
        )
        if not (input_changes.before and output_changes.before):
            input_changes, output_changes = input_changes._replace(
                before=None
            ), output_changes._replace(before=None)
        if (input_changes.before, output_changes.before) != (
            input_changes.now,
            output_changes.now,
        ):
            lines = read_history_lines(
                spark, input_dir, changes=input_changes
            ).unionByName(history_files.lines(files=output_changes.condition))
            with folder.batch() as batch:
                _write(
                    batch,
                    lines,
                    (
                        _read(folder)
                        if output_changes.before
                        else _read(folder, batches=[])
                    ),
                )
                version = (
                    folder.note("version")
                    if output_changes.before
                    else str(batch.number)
                )
                batch.notes.update(
                    earlier=input_changes.now, own=output_changes.now, version=version
                )
        return _read(folder)


def _read(folder: BatchFolder, batches: list[int] | None = None) -> FileIndex:
    ranges = folder.read(_RANGES, NUMBER_RANGES, batches)
    corrupt_jobs = folder.read(_DAMAGE, _CORRUPT_JOB_SCHEMA, batches)
    return FileIndex(ranges, corrupt_jobs, folder.note("version"))


def _write(batch: Batch, lines: DataFrame, existing_index: FileIndex) -> None:
    decoded = checkpoint(
        decode_lines(lines).selectExpr("job", "number", "line_id", "valid")
    )
    ranges = build_range_index(decoded.filter("valid"), existing_index.ranges)
    invalid = existing_index.damaged_jobs.union(
        decoded.filter("NOT valid").selectExpr("job", "1L", "line_id")
    )
    corrupt_jobs = summarize(
        invalid,
        ["job"],
        invalid_lines="sum(invalid_lines)",
        first_bad_line_id="min(first_bad_line_id)",
    )
    run_concurrently(
        lines.sparkSession,
        partial(ranges.write.parquet, batch.replace(_RANGES)),
        partial(corrupt_jobs.write.parquet, batch.replace(_DAMAGE)),
    )
