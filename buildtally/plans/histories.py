"""Maintenance plans for build histories stored as tables and JSON Lines files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.jobs import archive
from buildtally.operators import history
from buildtally.operators.timeseries import DEFAULT_RANGE_HOURS, ReportRange
from buildtally.plans import shared_sql as sql
from buildtally.plans.defaults import AS_OF
from buildtally.sinks.day_archive import DayArchive
from buildtally.sinks.history_files import HistoryFiles
from buildtally.sinks.history_table import HistoryTable
from buildtally.sources.history_lines import (
    LINE_FIELDS,
    check_files,
    decode_lines,
    parse_line_fields,
)
from buildtally.sources.tables import (
    read_builds,
    read_history,
    read_history_lines,
    read_optional_table,
)
from buildtally.workspace import unique_temp_path


def history_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the history files into a typed table with one record per build, quarantining malformed lines."""
    lines = read_history_lines(spark, data_dir)
    return archive.load_history_files(
        lines, output_dir or unique_temp_path(spark, "load"), strict
    )


HISTORY_FILES_LOAD_SQL = f"WITH {sql.LINES} SELECT {sql.RECORD_COLUMNS} FROM filed"


def history_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each history file, reporting whether it would fail a strict run and at which line."""
    return check_files(decode_lines(read_history_lines(spark, data_dir)))


HISTORY_FILES_CHECK_SQL = f"""
WITH {sql.LINES},
marked AS (
    SELECT *, is_valid AND line_id = max(line_id) OVER (PARTITION BY file_name, number, is_valid) AS is_build,
        is_build AND result NOT IN ('SUCCESS', 'FAILURE', 'ABORTED') AS is_unknown
    FROM lines
)
SELECT file_name, job, count(*) AS lines, count(*) FILTER (NOT is_valid) AS invalid_lines,
    count(*) FILTER (is_build) AS builds, count(*) FILTER (is_unknown) AS unknown_builds,
    CASE WHEN invalid_lines > 0 THEN 'damaged' WHEN unknown_builds > 0 THEN 'unknown_result' ELSE 'ok' END AS verdict,
    coalesce(min(line_id) FILTER (NOT is_valid), min(line_id) FILTER (is_unknown)) AS first_bad_line_id
FROM marked GROUP BY file_name, job
"""


def history_files_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
) -> DataFrame:
    """Build reports directly from the history files, rejecting jobs with malformed lines or unknown results."""
    lines = read_history_lines(spark, data_dir)
    period = ReportRange(as_of, range_hours)
    stats = archive.report_history_files(
        lines, period, output_dir or unique_temp_path(spark, "report")
    )
    percentile_cols = ("success_duration_min_90th", "success_duration_min_50th")
    return stats.selectExpr(
        "job",
        "bucket",
        "success",
        "failure",
        "aborted",
        "failure_pct",
        *percentile_cols,
    )


HISTORY_FILES_REPORT_SQL = f"""
WITH {sql.LINES}
SELECT job, bucket, success, failure, aborted, failure_pct, success_duration_min_90th, success_duration_min_50th
FROM {sql.report_subquery(source="filed")}
WHERE job NOT IN (SELECT job FROM lines WHERE NOT is_valid)
    AND job NOT IN (SELECT job FROM filed WHERE result NOT IN ('SUCCESS', 'FAILURE', 'ABORTED'))
"""


def history_files_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each job's history as JSON Lines, then read back and return the lines with their parsed fields."""
    files = HistoryFiles(spark, output_dir or unique_temp_path(spark, "export"))
    return parse_line_fields(files.replace(read_builds(spark, data_dir))).selectExpr(
        "job", *LINE_FIELDS, "line"
    )


HISTORY_FILES_EXPORT_SQL = f"""
WITH {sql.BUILDS},
written AS (
    SELECT job, struct_pack(
        number, project, branch, change_id, change_url, result,
        start_time := strftime(start_time, '%Y-%m-%d %H:%M:%S'), end_time := strftime(end_time, '%Y-%m-%d %H:%M:%S'),
        duration_sec, slave := agent, queue) AS record
    FROM builds
)
SELECT job, record.*, to_json(record)::VARCHAR AS line FROM written
"""


def history_import_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the history table and files into one table. Stored records take precedence over imported ones."""
    output_dir = output_dir or unique_temp_path(spark, "import")
    merged_table = HistoryTable(spark, f"{output_dir}/merged_history")
    merged_table.adopt(read_history(spark, data_dir))
    archive.import_history_files(
        merged_table, read_history_lines(spark, data_dir), f"{output_dir}/import_audit"
    )
    return merged_table.records()


HISTORY_IMPORT_MERGE_SQL = f"""
WITH {sql.BUILDS}, {sql.LINES}
SELECT {sql.RECORD_COLUMNS}, 'stored' AS origin FROM builds
UNION ALL
SELECT {sql.RECORD_COLUMNS}, 'imported' FROM filed ANTI JOIN builds USING (job, number)
"""


def history_clock_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each history file's UTC offset and convert its timestamps to UTC."""
    reference_names = ("build_details", "detail_responses", "build_history")
    reference_tables = (
        read_optional_table(spark, data_dir, name) for name in reference_names
    )
    lines = read_history_lines(spark, data_dir)
    return archive.convert_history_to_utc(
        lines, *reference_tables, output_dir or unique_temp_path(spark, "clock-repair")
    )


HISTORY_CLOCK_REPAIR_SQL = f"""
WITH {sql.BUILDS}, {sql.LINES}, {sql.COMBINED_DETAILS},
anchored AS (
    SELECT job, date_diff('second', date_trunc('second', coalesce(r.start_time, b.start_time)), f.start_time) AS ahead
    FROM filed f LEFT JOIN records r USING (job, number) LEFT JOIN builds b USING (job, number)
),
tallied AS (SELECT job, ahead, count(ahead) AS votes FROM anchored GROUP BY job, ahead),
offsets AS (
    SELECT job, sum(votes)::BIGINT AS anchors,
        CASE WHEN max(votes) >= 3 AND 2 * max(votes) > sum(votes) THEN arg_max(ahead, votes) END AS offset_sec
    FROM tallied GROUP BY job
)
SELECT * REPLACE (
    start_time - to_seconds(coalesce(offset_sec, 0)) AS start_time,
    end_time - to_seconds(coalesce(offset_sec, 0)) AS end_time)
FROM (SELECT {sql.RECORD_COLUMNS} FROM filed) JOIN offsets USING (job)
"""


def history_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the history to the latest record per build and flag builds with conflicting versions.

    Writes a `DayArchive` to `output_dir`. Reports that use it as input read only the day partitions in their range.
    """
    day_archive = DayArchive(spark, output_dir or unique_temp_path(spark, "compact"))
    day_archive.write(read_history(spark, data_dir))
    return day_archive.builds().drop("day")


HISTORY_COMPACT_SQL = f"""
WITH {sql.BUILDS}
SELECT {sql.RECORD_COLUMNS}, line_id, versions, conflicting
FROM builds
JOIN (SELECT job, number, count(*) AS versions FROM build_history GROUP BY ALL) USING (job, number)
JOIN (
    SELECT job, number, count(*) > 1 AS conflicting FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM build_history)
    GROUP BY ALL
) USING (job, number)
"""


def unknown_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored builds with an unknown result, which would block their job's report."""
    unknown_builds = history.unknown_results(read_history(spark, data_dir))
    return unknown_builds.selectExpr(
        "job", "number", "line_id", "result", "start_time", "agent"
    )


UNKNOWN_RESULTS_SQL = f"""
WITH {sql.BUILDS}
SELECT job, number, line_id, result, start_time, agent FROM builds ANTI JOIN known USING (line_id)
"""
