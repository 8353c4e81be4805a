"""Open the existing history for a scheduled run, from whichever formats the input folder contains."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from buildtally.operators.frames import with_columns, empty_frame
from buildtally.schemas import INPUT_TABLES
from buildtally.sinks.batches import BatchFolder
from buildtally.sinks.history_table import HistoryTable
from buildtally.sinks.set_aside import Quarantine
from buildtally.sources.arrivals import (
    FileChanges,
    FileCheckpoint,
    detect_file_changes,
    get_table_version,
)
from buildtally.sources.history_lines import (
    decode_lines,
    invalid_lines,
    get_valid_records,
)
from buildtally.sources.tables import (
    read_earlier_history,
    read_history_lines,
    read_table,
)
from buildtally.workspace import run_concurrently

_LINES_TABLE = "lines"
_LINE_KEY = ["file_name", "line_id", "line_hash"]
_DECODED_LINE_SCHEMA = {
    **INPUT_TABLES["build_history"],
    "file_name": "string",
    "line": "string",
    "line_hash": "bigint",
    "valid": "boolean",
}


class Fleet(NamedTuple):
    """A collector's history layered over the input histories, and the jobs whose history file has invalid lines."""

    history: HistoryTable
    damaged_jobs: DataFrame


def open_combined_history(
    spark: SparkSession, input_dir: str, path: str
) -> HistoryTable:
    """Open the history at `path`, layered over the input folder's `build_history` table if it exists."""
    version = get_table_version(spark, input_dir, "build_history")
    return HistoryTable(
        spark, path, read_earlier_history(spark, input_dir), version=version
    )


def open_fleet(spark: SparkSession, input_dir: str, path: str, mixed: bool) -> Fleet:
    """Like `open_combined_history`. If `mixed`, also include history files, which are decoded once and stored."""
    if not mixed:
        return Fleet(
            open_combined_history(spark, input_dir, path),
            empty_frame(spark, {"job": "string"}),
        )
    folder = BatchFolder(spark, f"{path}/decoded_files")
    with folder.exclusive():
        changes = detect_file_changes(
            spark,
            input_dir,
            {"build_history": None, "history_lines": folder.note(_LINES_TABLE)},
        )
        _decode_new_lines(
            folder, input_dir, changes["history_lines"], Quarantine(spark, path)
        )
        lines = folder.read(_LINES_TABLE, _DECODED_LINE_SCHEMA)
        version = (
            f"{changes['build_history'].now.digest}+{folder.batches(_LINES_TABLE)[-1]}"
        )
    history = HistoryTable(
        spark,
        path,
        read_earlier_history(spark, input_dir),
        get_valid_records(lines),
        version,
    )
    return Fleet(history, invalid_lines(lines).selectExpr("job").distinct())


def _decode_new_lines(
    folder: BatchFolder, input_dir: str, changes: FileChanges, quarantine: Quarantine
) -> None:
    """Decode and append lines from new files. After other changes, e.g. a repair, diff lines by position and hash."""
    spark = folder.spark
    is_table = changes.now != FileCheckpoint()
    decode = partial(decode_lines, keeping=["line_hash"])
    if is_table and changes.before == changes.now:
        return
    with folder.batch() as batch:
        if is_table and changes.before:
            lines = _with_line_hash(
                read_table(spark, input_dir, "history_lines", files=changes.condition)
            )
            decoded, path = decode(lines), batch.extend(_LINES_TABLE)
        else:
            lines, existing = _with_line_hash(
                read_history_lines(spark, input_dir)
            ), folder.read(_LINES_TABLE, _DECODED_LINE_SCHEMA)
            added = lines.join(existing, _LINE_KEY, "left_anti")
            removed = existing.join(lines, _LINE_KEY, "left_anti")
            if (
                not is_table
                and folder.batches(_LINES_TABLE)
                and all(run_concurrently(spark, added.isEmpty, removed.isEmpty))
            ):
                return
            decoded, path = decode(added).unionByName(
                existing.join(lines, _LINE_KEY, "left_semi")
            ), batch.replace(_LINES_TABLE)
        decoded.write.parquet(path, partitionBy="valid")
        quarantine.add(
            "lines",
            invalid_lines(
                folder.read(_LINES_TABLE, _DECODED_LINE_SCHEMA, [batch.number])
            ),
            "'not_a_record'",
        )
        batch.notes[_LINES_TABLE] = changes.now if is_table else None


def _with_line_hash(lines: DataFrame) -> DataFrame:
    return with_columns(lines, line_hash="xxhash64(line)")
