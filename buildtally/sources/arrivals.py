"""Detect new data in the input tables since the previous run.

A table may grow through new files or be overwritten with additional rows. Previously read files that have not
changed are skipped without being opened. In the remaining files, previously read rows are identified by ID.
"""

from functools import reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from buildtally.operators.frames import summarize
from buildtally.operators.joins import bitmap_filter
from buildtally.sinks.folders import Folder
from buildtally.workspace import checkpoint_with_metrics


class FileCheckpoint(NamedTuple):
    """The state of a table's files: the `newest` modification time in epoch milliseconds and a metadata `digest`."""

    newest: int = 0
    digest: int = 0


class FileChanges(NamedTuple):
    """A reader's previous checkpoint, if its files are all unchanged, and the table's current checkpoint."""

    before: FileCheckpoint | None
    now: FileCheckpoint

    @property
    def condition(self) -> str:
        """SQL predicate selecting the files to read. Spark pushes it down to the file listing."""
        mtime_expr = "unix_millis(_metadata.file_modification_time)"
        lower_bound = f"{mtime_expr} > {self.before.newest} AND " if self.before else ""
        return (
            "false"
            if self.before == self.now
            else f"{lower_bound}{mtime_expr} <= {self.now.newest}"
        )


def detect_file_changes(
    spark: SparkSession, data_dir: str, checkpoints: dict[str, list | None]
) -> dict[str, FileChanges]:
    """Compare each table's files with its checkpoint, using only names, sizes and modification times.

    A checkpoint is invalidated if an existing file was modified or deleted, or a new file is backdated.
    Directory listings are aggregated in a Spark job because they can be arbitrarily large.
    """
    checkpoints = {
        table: FileCheckpoint(*checkpoint) if checkpoint else None
        for table, checkpoint in checkpoints.items()
    }
    changes = {
        table: _compare_with_empty(checkpoint)
        for table, checkpoint in checkpoints.items()
    }
    folder, listings = Folder(spark, data_dir), []
    for table, checkpoint in checkpoints.items():
        if not (location := folder.subfolder(f"{table}.parquet")).exists():
            continue
        if status := location.file_status():
            current = FileCheckpoint(
                status[0],
                int.from_bytes(
                    sha256(f"{location.uri()} {status}".encode()).digest()[:8]
                ),
            )
            changes[table] = FileChanges(
                checkpoint if checkpoint == current else None, current
            )
        else:
            listings.append(_list_files(spark, [location.path], table, checkpoint))
    return changes | _compare_with_checkpoints(listings, checkpoints)


def detect_path_changes(
    spark: SparkSession,
    paths: list[str],
    checkpoint: list | None,
    pattern: str | None = None,
) -> FileChanges:
    """Like `detect_file_changes`, but for all files under `paths`, or only top-level files matching `pattern`."""
    checkpoint = FileCheckpoint(*checkpoint) if checkpoint else None
    listings = (
        [_list_files(spark, paths, "files", checkpoint, pattern)] if paths else []
    )
    return _compare_with_checkpoints(listings, {"files": checkpoint}).get(
        "files", _compare_with_empty(checkpoint)
    )


def get_table_version(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a version string that changes whenever any of the table's files changes."""
    return str(detect_file_changes(spark, data_dir, {table: None})[table].now.digest)


def filter_unseen_rows(
    df: DataFrame, seen_df: DataFrame, max_seen_id: int | None
) -> DataFrame:
    """Return the rows whose ID is not in `seen_df`. The ID must be the first column of both DataFrames.

    IDs increase in arrival order, so normally all exceed `max_seen_id` and `seen_df` is not read. If there are
    late or duplicate rows, it is read starting from their lowest ID.
    """
    if max_seen_id is None:
        return df
    id_column = df.columns[0]
    newer_df = df.filter(f"{id_column} > {max_seen_id}")
    older_df = df.filter(f"{id_column} <= {max_seen_id}")
    (min_id,) = older_df.selectExpr(f"min({id_column})").first()
    if min_id is None:
        return newer_df
    seen_ids = seen_df.selectExpr(f"{seen_df.columns[0]} AS {id_column}").filter(
        f"{id_column} >= {min_id}"
    )
    late_ids, metrics = checkpoint_with_metrics(
        older_df.selectExpr(id_column).distinct().join(seen_ids, id_column, "left_anti")
    )
    return (
        newer_df.union(
            bitmap_filter(older_df, late_ids, [id_column]).join(
                late_ids, id_column, "left_semi"
            )
        )
        if metrics["rows"]
        else newer_df
    )


def _compare_with_empty(checkpoint: FileCheckpoint | None) -> FileChanges:
    return FileChanges(
        checkpoint if checkpoint == FileCheckpoint() else None, FileCheckpoint()
    )


def _compare_with_checkpoints(
    listings: list[DataFrame], checkpoints: dict[str, FileCheckpoint | None]
) -> dict[str, FileChanges]:
    changes = {}
    if listings:
        files = reduce(DataFrame.union, listings).coalesce(
            listings[0].sparkSession.sparkContext.defaultParallelism
        )
        digest_exprs = {
            "digest": "bit_xor(file)",
            "marked": "bit_xor(IF(marked, file, 0L))",
        }
        for table, max_mtime, digest, covered_digest in summarize(
            files, ["name"], newest="max(written)", **digest_exprs
        ).collect():
            is_valid = (
                checkpoints[table] and checkpoints[table].digest == covered_digest
            )
            changes[table] = FileChanges(
                checkpoints[table] if is_valid else None,
                FileCheckpoint(max_mtime, digest),
            )
    return changes


def _list_files(
    spark: SparkSession,
    paths: list[str],
    table: str,
    checkpoint: FileCheckpoint | None,
    pattern: str | None = None,
) -> DataFrame:
    read_options = (
        {"pathGlobFilter": pattern} if pattern else {"recursiveFileLookup": True}
    )
    return spark.read.load(paths, "binaryFile", **read_options).selectExpr(
        f"'{table}' AS name",
        "unix_millis(modificationTime) AS written",
        "xxhash64(path, length, modificationTime) AS file",
        f"unix_millis(modificationTime) <= {checkpoint.newest if checkpoint else 0} AS marked",
    )
