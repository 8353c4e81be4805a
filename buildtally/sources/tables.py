"""Readers for the input folder, which holds one `<name>.parquet` file or folder per table.

A `DayArchive` can be used in place of `build_history`.
"""

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from buildtally.errors import MissingTableError
from buildtally.operators.frames import empty_frame
from buildtally.operators.history import (
    latest_records,
    require_known_results,
    unknown_results,
)
from buildtally.operators.recent import RangeView, get_builds_since, range_view
from buildtally.operators.timeseries import ReportRange
from buildtally.schemas import INPUT_TABLES, to_ddl
from buildtally.sinks.day_archive import DayArchive
from buildtally.sinks.folders import Folder
from buildtally.sinks.history_files import HistoryFiles
from buildtally.sinks.layout import filter_by_job
from buildtally.sources.answers import (
    decode_details,
    get_valid_details,
    get_valid_listings,
)
from buildtally.sources.arrivals import (
    FileChanges,
    FileCheckpoint,
    detect_file_changes,
    detect_path_changes,
)
from buildtally.sources.hidden_files import (
    HIDDEN_NAME,
    compute_hidden_files_digest,
    is_hidden_history,
    read_hidden_files,
)
from buildtally.sources.history_lines import filter_lines_by_job
from buildtally.workspace import checkpoint

# Subfolder of a collector's output folder that holds its JSON Lines files.
HISTORY_FILES = "history_files"

_FILE_PATTERN = "*.json"
_JSON_TABLES = ("history_lines", "job_listings", "detail_responses")
_ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {(1 << 33) - 1})"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists."""
    return Folder(spark, f"{data_dir}/{name}.parquet").exists()


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job: str | None = None,
    files: str | None = None,
    spread: bool = True,
) -> DataFrame:
    """Read an input table with its declared schema. The optional `job` filter is pushed down to the scan.

    `files` is a predicate on `_metadata` that selects the files to read. JSON compresses so well that a file too
    small to split can still be slow to parse, so `spread` repartitions such tables across all cores.
    """
    try:
        df = spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
            f"{data_dir}/{name}.parquet"
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingTableError(f"{data_dir} has no table {name}") from error
        raise
    df = df.filter(files) if files else df
    df = (
        filter_lines_by_job(df, job)
        if name == "history_lines"
        else filter_by_job(df, job)
    )
    num_cores = spark.sparkContext.defaultParallelism
    if spread and name in _JSON_TABLES and df.rdd.getNumPartitions() < num_cores:
        return df.repartition(num_cores)
    return df


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str, job: str | None = None
) -> DataFrame:
    """Read a table like `read_table`, but return an empty DataFrame if it is missing."""
    try:
        return read_table(spark, data_dir, name, job)
    except MissingTableError:
        return empty_frame(spark, INPUT_TABLES[name])


def read_history(
    spark: SparkSession, data_dir: str, job: str | None = None
) -> DataFrame:
    """Read all stored records, including superseded ones."""
    if archive := _find_archive(spark, data_dir):
        return archive.builds(job).selectExpr(*INPUT_TABLES["build_history"])
    return read_table(spark, data_dir, "build_history", job)


def read_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest record for each stored build."""
    return latest_records(read_history(spark, data_dir))


def read_builds_since(
    spark: SparkSession, data_dir: str, since: datetime, job: str | None = None
) -> DataFrame:
    """Read the stored builds that start at or after `since`. For an archive, the entire first day is included."""
    if archive := _find_archive(spark, data_dir):
        return archive.builds(job, first_day=since.date())
    return get_builds_since(read_table(spark, data_dir, "build_history", job), since)


def read_range_view(
    spark: SparkSession,
    data_dir: str,
    since: datetime,
    series: list[str],
    job: str | None,
    idle_series: bool = False,
) -> RangeView:
    """Return the `range_view` of a folder's history. For an archive, days before `since` are pruned."""
    if archive := _find_archive(spark, data_dir):
        return archive.range_view(since, series, job)
    return range_view(
        read_table(spark, data_dir, "build_history", job),
        since,
        series,
        idle_series=idle_series,
    )


def read_report_builds(
    spark: SparkSession,
    data_dir: str,
    period: ReportRange,
    series: list[str],
    job: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the builds needed to report on `period`. With `strict`, raise on an unknown result of any age."""
    if strict:
        require_known_results(unknown_results(read_history(spark, data_dir, job)))
    return read_range_view(spark, data_dir, period.start, series, job).builds


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the valid job listings."""
    return get_valid_listings(read_table(spark, data_dir, "job_listings"))


def read_details(
    spark: SparkSession, data_dir: str, job: str | None = None
) -> DataFrame:
    """Read `build_details`, falling back to the valid `detail_responses`, checkpointed so they are decoded once."""
    try:
        return read_table(spark, data_dir, "build_details", job)
    except MissingTableError:
        return checkpoint(
            get_valid_details(
                decode_details(read_table(spark, data_dir, "detail_responses", job))
            )
        )


def read_earlier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing history that a collector starts from. It is empty for a new installation."""
    return read_optional_table(spark, data_dir, "build_history")


def read_history_lines(
    spark: SparkSession,
    data_dir: str,
    job: str | None = None,
    changes: FileChanges | None = None,
) -> DataFrame:
    """Read `history_lines`, falling back to the folder's JSON Lines files. A missing folder yields no rows.

    The fallback prefers files that this library exported or collected to the folder over its `<job>.json` files.
    Given `changes` from `line_changes`, only the files that are new since the checkpoint are opened.
    """
    file_filter = changes and changes.condition
    try:
        return read_table(spark, data_dir, "history_lines", job, file_filter)
    except MissingTableError:
        if history_files := _find_history_files(spark, data_dir):
            return history_files.lines(job, file_filter)
        return filter_lines_by_job(read_history_files(spark, data_dir, changes), job)


def line_changes(spark: SparkSession, data_dir: str, mark: list | None) -> FileChanges:
    """Detect changes since the checkpoint `mark` in whichever files `read_history_lines` would read."""
    if has_table(spark, data_dir, "history_lines"):
        return detect_file_changes(spark, data_dir, {"history_lines": mark})[
            "history_lines"
        ]
    if history_files := _find_history_files(spark, data_dir):
        return history_files.changes(mark)
    folder = Folder(spark, data_dir)
    hidden_digest = (
        compute_hidden_files_digest(folder.uri()) if _has_hidden_files(folder) else 0
    )

    def xor_hidden_digest(file_checkpoint: list | None) -> FileCheckpoint | None:
        """XOR the hidden files' digest into or out of a checkpoint, since Spark's listing omits those files."""
        return file_checkpoint and FileCheckpoint(
            file_checkpoint[0], file_checkpoint[1] ^ hidden_digest
        )

    visible_changes = detect_path_changes(
        spark,
        [data_dir] if folder.exists() else [],
        xor_hidden_digest(mark),
        _FILE_PATTERN,
    )
    return FileChanges(*map(xor_hidden_digest, visible_changes))


def read_history_files(
    spark: SparkSession, path: str, changes: FileChanges | None = None
) -> DataFrame:
    """Read a folder's `<job>.json` files, including hidden ones, with the `history_lines` schema."""
    folder = Folder(spark, path)
    if not folder.exists():
        return empty_frame(spark, INPUT_TABLES["history_lines"])
    lines = _read_numbered_lines(spark, path, changes.condition if changes else "true")
    if (changes and changes.before) or not _has_hidden_files(folder):
        return lines
    return lines.union(read_hidden_files(spark, folder.uri()))


def _find_history_files(spark: SparkSession, data_dir: str) -> HistoryFiles | None:
    candidates = (
        HistoryFiles(spark, path) for path in (data_dir, f"{data_dir}/{HISTORY_FILES}")
    )
    return next((candidate for candidate in candidates if candidate.exists()), None)


def _has_hidden_files(folder: Folder) -> bool:
    return any(map(is_hidden_history, folder.names()))


def _find_archive(spark: SparkSession, data_dir: str) -> DayArchive | None:
    if has_table(spark, data_dir, "build_history"):
        return None
    archive = DayArchive(spark, data_dir)
    return archive if archive.exists() else None


def _read_numbered_lines(spark: SparkSession, path: str, files: str) -> DataFrame:
    """Read text lines and assign each a `line_id`: the split's byte offset plus the row's index in its partition.

    Large files are read in splits. A split has no more lines than bytes, so the ID increases within each file.
    """
    lines = spark.read.text(path, pathGlobFilter=_FILE_PATTERN)
    return lines.filter(
        f"{files} AND _metadata.file_name NOT RLIKE '{HIDDEN_NAME}'"
    ).selectExpr(
        f"_metadata.file_block_start + {_ROW_INDEX_IN_PARTITION} AS line_id",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS line",
    )
