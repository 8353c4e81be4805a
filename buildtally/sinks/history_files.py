"""Build history stored as JSON lines, partitioned by job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from buildtally.functions.literals import text
from buildtally.operators.frames import empty_frame
from buildtally.operators.history import latest_records
from buildtally.schemas import INPUT_TABLES
from buildtally.sinks.batches import BatchFolder
from buildtally.sinks.folders import Folder
from buildtally.sinks.layout import shard_of
from buildtally.sinks.mounted_files import read_lines, write_lines
from buildtally.sources.arrivals import FileChanges, detect_path_changes
from buildtally.sources.history_lines import (
    encode_lines,
    parse_line_fields,
    filter_lines_by_job,
)
from buildtally.workspace import SHUFFLE_PARTITIONS, checkpoint

_LINES = "lines"
_BUILDS_PER_FILE = 50_000

# With this many directories at one level, Spark lists them in parallel, one task per directory.
_SHARDS = 64

# File systems limit names to 255 bytes. Longer names are split across nested directories.
_NAME_LENGTH = 240

# Spark's directory name for a null partition value.
_NO_NAME = "__HIVE_DEFAULT_PARTITION__"

# A batch is invisible until its commit marker is written, so files need not be renamed serially at job commit.
_TASKS_MOVE_THEIR_FILES = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class HistoryFiles:
    """History lines stored under `path`, with one `file=<job>.json` directory per job and batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = BatchFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any lines have been written."""
        return bool(self.folder.batches(_LINES))

    def lines(self, job: str | None = None, files: str | None = None) -> DataFrame:
        """Read lines, optionally filtered by the `files` predicate. With `job`, list only that job's directories."""
        return filter_lines_by_job(
            self._written(self.folder.batches(_LINES), job, files), job
        )

    def changes(self, mark: list | None) -> FileChanges:
        """Detect file changes since the checkpoint `mark`, using only names, sizes and modification times."""
        paths = [
            self.folder.location(_LINES, batch) for batch in self.folder.batches(_LINES)
        ]
        return detect_path_changes(self.folder.spark, paths, mark)

    def append(self, records: DataFrame) -> DataFrame:
        """Atomically append one line per build and return the lines read back. Later lines supersede earlier ones."""
        return self._add(records, whole=False)

    def replace(self, records: DataFrame) -> DataFrame:
        """Like `append`, but overwrite all previously written lines."""
        return self._add(records, whole=True)

    def compact(self) -> None:
        """Compact into a single batch, keeping the latest line per build and all corrupt lines."""
        with self.folder.batch() as batch:
            fields = parse_line_fields(self._written(self.folder.batches(_LINES)))
            lines = checkpoint(fields.selectExpr("job", "number", "line_id", "line"))
            self._write(
                self._by_job(
                    latest_records(lines).union(lines.filter("number IS NULL"))
                ),
                batch.replace(_LINES),
            )

    def _add(self, records: DataFrame, whole: bool) -> DataFrame:
        with self.folder.batch() as batch:
            path = batch.replace(_LINES) if whole else batch.extend(_LINES)
            written_df = self._write(encode_lines(self._by_job(records)), path)
        if written_df is None:
            return self._written([batch.number])
        return written_df.selectExpr(f"{batch.number}L AS line_id", "file_name", "line")

    def _by_job(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort by job, splitting very large jobs across tasks and files by build number."""
        num_partitions = int(self.folder.spark.conf.get(SHUFFLE_PARTITIONS))
        bucket_expr = f"nullif(number div {_BUILDS_PER_FILE}, 0)"
        return rows.repartition(
            num_partitions, "job", F.expr(bucket_expr)
        ).sortWithinPartitions(xxhash64("job"), "job")

    def _write(self, lines: DataFrame, path: str) -> DataFrame | None:
        """Write lines clustered with `_by_job`. Return them read back if no directory listing is needed, else None."""
        folder = Folder(self.folder.spark, path)
        if (root := folder.mounted_path()) is None:
            return self._write_to_store(lines, path)
        folder.create()
        files = write_lines(
            lines.selectExpr(f"{_folder_path('job')} AS folder", "line"), root
        )
        return read_lines(
            files.selectExpr("path", f"{_decode_file_name('path')} AS file_name"), root
        )

    def _write_to_store(self, lines: DataFrame, path: str) -> None:
        name_expr = _encode_folder_name("job")
        (max_length,) = lines.selectExpr(
            f"coalesce(max(length({name_expr})), 0)"
        ).first()
        overflow_exprs = {
            f"file{start}": f"'-' || substring({name_expr}, {start + 1}, {_NAME_LENGTH})"
            for start in range(_NAME_LENGTH, max_length, _NAME_LENGTH)
        }
        partition_exprs = {**_partition_exprs("job"), **overflow_exprs}
        output_df = lines.selectExpr(
            *(f"{expr} AS {column}" for column, expr in partition_exprs.items()), "line"
        )
        output_df.write.partitionBy(*partition_exprs).options(
            **_TASKS_MOVE_THEIR_FILES
        ).text(path)

    def _written(
        self, batches: list[int], job: str | None = None, files: str | None = None
    ) -> DataFrame:
        """Read the given batches. Builds are unique within a batch, so the batch number serves as `line_id`."""
        spark, paths = self.folder.spark, [
            self.folder.location(_LINES, batch) for batch in batches
        ]
        if paths and job is not None:
            shard, file = spark.sql(
                f"SELECT {', '.join(_partition_exprs(text(job)).values())}"
            ).first()
            paths = [
                job_path
                for path in paths
                if Folder(
                    spark, job_path := f"{path}/shard={shard}/file={file}"
                ).exists()
            ]
        if not paths:
            return empty_frame(spark, INPUT_TABLES["history_lines"])
        path_expr = f"substring_index(_metadata.file_path, '/{_LINES}/batch=', -1)"
        lines = spark.read.text(paths, recursiveFileLookup=True).filter(files or "true")
        return lines.selectExpr(
            f"bigint(substring_index({path_expr}, '/', 1)) AS line_id",
            f"{_decode_file_name(path_expr)} AS file_name",
            "value AS line",
        )


def _encode_folder_name(job: str) -> str:
    """Return a SQL expression that encodes any job name as a non-empty ASCII directory name.

    URL-encoded output never contains a tilde, so it can replace the percent sign, which Spark would escape again.
    """
    return f"replace(replace(url_encode({job} || '.json'), '*', '%2A'), '%', '~')"


def _partition_exprs(job: str) -> dict[str, str]:
    return {
        "shard": shard_of(job, _SHARDS),
        "file": f"left({_encode_folder_name(job)}, {_NAME_LENGTH})",
    }


def _folder_path(job: str) -> str:
    """Return a SQL expression for a job's full partition path.

    Each byte encodes to at most three characters, so most names can skip the splitting step.
    """
    name_expr = _encode_folder_name(job)
    partition_exprs = _partition_exprs(job)
    offsets_expr = f"sequence(0, length({name_expr}) - 1, {_NAME_LENGTH})"
    segment_expr = f"IF(start = 0, '', '/file' || start || '=-' || substring({name_expr}, start + 1, {_NAME_LENGTH}))"
    overflow_expr = (
        f"array_join(transform({offsets_expr}, start -> {segment_expr}), '')"
    )
    return (
        f"concat('shard=', {partition_exprs['shard']}, '/file=', coalesce({partition_exprs['file']}, '{_NO_NAME}'), "
        f"IF(3 * octet_length({job} || '.json') > {_NAME_LENGTH}, {overflow_expr}, ''))"
    )


def _decode_file_name(path: str) -> str:
    """Return a SQL expression that decodes `<job>.json` from a path's partition directories."""
    name_expr = (
        f"array_join(regexp_extract_all({path}, '/file(?:=|[0-9]+=-)([^/]*)'), '')"
    )
    return f"url_decode(replace({name_expr}, '~', '%'))"
