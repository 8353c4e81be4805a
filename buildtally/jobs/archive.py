"""Load, import, repair and report on existing build histories."""

from pyspark.sql import DataFrame, SparkSession

from buildtally.operators.clocks import (
    estimate_clock_offsets,
    apply_clock_offsets,
    get_reference_start_times,
)
from buildtally.operators.history import count_ingested_builds, latest_records
from buildtally.operators.stats import overall_stats
from buildtally.operators.timeseries import ReportRange
from buildtally.schemas import BUILD_RECORD
from buildtally.sinks.batches import new_version
from buildtally.sinks.day_archive import DayArchive
from buildtally.sinks.history_table import HistoryTable
from buildtally.sinks.layout import save, save_by_job
from buildtally.sources.arrivals import detect_file_changes
from buildtally.sources.history_lines import (
    check_files,
    decode_lines,
    invalid_lines,
    require_valid_lines,
    get_valid_records,
)
from buildtally.sources.tables import read_table
from buildtally.workspace import checkpoint, run_concurrently


def sync_archive(spark: SparkSession, input_dir: str, output_dir: str) -> DayArchive:
    """Incrementally sync the archive in `output_dir` with the `build_history` input table.

    Only files added since the last call are read. If a previously read file has changed, the archive is rebuilt.
    """
    archive = DayArchive(spark, output_dir)
    table = "build_history"
    with archive.folder.exclusive():
        file_changes = detect_file_changes(
            spark, input_dir, {table: archive.folder.note("mark")}
        )[table]
        if file_changes.before != file_changes.now:
            write_fn = archive.add if file_changes.before else archive.write
            write_fn(
                read_table(spark, input_dir, table, files=file_changes.condition),
                file_changes.now,
            )
    return archive


def load_history_files(
    lines: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Parse history lines into the typed `records` table, deduplicated by build.

    Invalid lines are written to `invalid_lines`. With `strict`, they raise an error instead and nothing is written.
    """
    spark = lines.sparkSession
    decoded = checkpoint(decode_lines(lines))
    if strict:
        require_valid_lines(decoded)
    builds = latest_records(get_valid_records(decoded)).selectExpr(*BUILD_RECORD)
    with new_version(spark, output_dir) as table_path:
        records, _ = run_concurrently(
            spark,
            lambda: save_by_job(builds, table_path("records"), ["number"]),
            lambda: invalid_lines(decoded).write.parquet(table_path("invalid_lines")),
        )
    return records


def import_history_files(
    history: HistoryTable, lines: DataFrame, audit_dir: str
) -> None:
    """Append builds from history files that are missing from `history`. Existing records are never overwritten.

    Two tables are written to `audit_dir`: `invalid_lines`, and per-job `counts` of existing and added builds.
    """
    spark = lines.sparkSession
    decoded = checkpoint(decode_lines(lines))
    with history.folder.exclusive(), new_version(spark, audit_dir) as table_path:
        existing_keys = history.keys()
        added = history.append(
            latest_records(get_valid_records(decoded)), origin="imported"
        )
        run_concurrently(
            spark,
            lambda: count_ingested_builds(existing_keys, added).write.parquet(
                table_path("counts")
            ),
            lambda: invalid_lines(decoded).write.parquet(table_path("invalid_lines")),
        )


def report_history_files(
    lines: DataFrame, report_range: ReportRange, output_dir: str
) -> DataFrame:
    """Write the `report` for jobs whose files pass validation, and list the rest in `refused_jobs` with the reason."""
    required_columns = (
        "line_id",
        "file_name",
        "job",
        "number",
        "result",
        "start_time",
        "duration_sec",
        "valid",
    )
    decoded = checkpoint(decode_lines(lines).selectExpr(*required_columns))
    stats = overall_stats(latest_records(decoded.filter("valid")), report_range)
    with new_version(lines.sparkSession, output_dir) as table_path:
        rejected_jobs = save(
            check_files(decoded).filter("verdict <> 'ok'"), table_path("refused_jobs")
        )
        return save_by_job(
            stats.join(rejected_jobs, "job", "left_anti"),
            table_path("report"),
            ["bucket"],
            clustered=True,
        )


def convert_history_to_utc(
    lines: DataFrame,
    details: DataFrame,
    responses: DataFrame,
    history: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Convert build timestamps from history files to UTC, then write and return the `records` table.

    `offsets` contains each job's `anchors` and `offset_sec`, which is null if its timestamps could not be converted.
    `invalid_lines` contains the lines that are not valid records. The source files are not modified.
    """
    spark = lines.sparkSession
    decoded = checkpoint(decode_lines(lines))
    records = get_valid_records(decoded)
    builds = latest_records(records).selectExpr(*BUILD_RECORD)
    with new_version(spark, output_dir) as table_path:
        offsets, _ = run_concurrently(
            spark,
            lambda: save(
                estimate_clock_offsets(
                    builds,
                    get_reference_start_times(records, details, responses, history),
                ),
                table_path("offsets"),
            ),
            lambda: invalid_lines(decoded).write.parquet(table_path("invalid_lines")),
        )
        return save_by_job(
            apply_clock_offsets(builds, offsets), table_path("records"), ["number"]
        )
