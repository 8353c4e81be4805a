"""Rates and duration statistics per job and per agent."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.literals import text
from buildtally.jobs.collect import collect
from buildtally.jobs.daily_stats import DailyStats
from buildtally.jobs.intake import open_combined_history
from buildtally.operators.joins import salted_join
from buildtally.operators.reports import resolve_job_options, get_longest_range
from buildtally.operators.stats import agent_stats, overall_stats
from buildtally.operators.timeseries import (
    DEFAULT_RANGE_HOURS,
    MAX_HOURLY_RANGE_HOURS,
    ReportRange,
)
from buildtally.plans import shared_sql as sql
from buildtally.plans.defaults import AS_OF
from buildtally.sinks.batches import BatchFolder
from buildtally.sinks.layout import cluster_by_job, filter_by_job, save_by_job
from buildtally.sinks.report_store import get_sort_columns
from buildtally.sources.tables import read_report_builds, read_table
from buildtally.workspace import unique_temp_path


def job_stats_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    job: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the main report: daily rates and duration statistics per job, sorted by time."""
    report_range = ReportRange(as_of, range_hours)
    stats_df = overall_stats(
        read_report_builds(spark, data_dir, report_range, ["job"], job, strict),
        report_range,
    )
    return _replace(
        stats_df, output_dir or unique_temp_path(spark, "job-stats"), "job_stats", job
    )


JOB_STATS_DAILY_SQL = f"WITH {sql.BUILDS} SELECT * FROM {sql.report_subquery()}"


def job_stats_hourly(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_hours: int = MAX_HOURLY_RANGE_HOURS,
    job: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute the short-range report: hourly rates and duration statistics per job."""
    report_range = ReportRange(as_of, range_hours)
    return overall_stats(
        read_report_builds(spark, data_dir, report_range, ["job"], job, strict),
        report_range,
    )


JOB_STATS_HOURLY_SQL = (
    f"WITH {sql.BUILDS} SELECT * FROM {sql.report_subquery(hours=24)}"
)


def agent_stats_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    job: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write daily rates and duration statistics per job and agent, sorted by time."""
    report_range = ReportRange(as_of, range_hours)
    stats_df = agent_stats(
        read_report_builds(
            spark, data_dir, report_range, ["job", "agent"], job, strict
        ),
        report_range,
    )
    return _replace(
        cluster_by_job(stats_df),
        output_dir or unique_temp_path(spark, "agent-stats"),
        "agent_stats",
        job,
    )


AGENT_STATS_DAILY_SQL = f"WITH {sql.BUILDS} SELECT * FROM {sql.report_subquery('job, agent')} WHERE agent IS NOT NULL"


def agent_stats_hourly(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_hours: int = MAX_HOURLY_RANGE_HOURS,
    job: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute hourly rates and duration statistics per job and agent."""
    report_range = ReportRange(as_of, range_hours)
    return agent_stats(
        read_report_builds(
            spark, data_dir, report_range, ["job", "agent"], job, strict
        ),
        report_range,
    )


AGENT_STATS_HOURLY_SQL = f"WITH {sql.BUILDS} SELECT * FROM {sql.report_subquery('job, agent', 24)} WHERE agent IS NOT NULL"


def job_stats_configured(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, job: str | None = None
) -> DataFrame:
    """Compute statistics for each configured job, using its own report range and the corresponding bucket width."""
    ranges_df = resolve_job_options(
        read_table(spark, data_dir, "job_settings", job)
    ).selectExpr("job", "range_hours")
    builds_df = read_report_builds(
        spark, data_dir, get_longest_range(ranges_df, as_of), ["job"], job
    )
    return overall_stats(
        salted_join(builds_df, ranges_df, ["job"], "number"),
        ReportRange(as_of, hours=None),
    )


JOB_STATS_CONFIGURED_SQL = f"""
WITH {sql.BUILDS}
SELECT * FROM {sql.report_subquery(hours="coalesce(range_hours, 336)", source="known JOIN job_settings USING (job)")}
"""


def stats_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collect new builds, upsert statistics for the affected days only, and return the upserted rows."""
    output_dir = output_dir or unique_temp_path(spark, "daily-stats")
    history = open_combined_history(spark, data_dir, f"{output_dir}/history")
    daily_stats = DailyStats(spark, f"{output_dir}/daily_stats")
    daily_stats.catch_up(history)
    collect(history, data_dir)
    return daily_stats.catch_up(history)


STATS_UPSERT_SQL = f"""
WITH {sql.BUILDS}, {sql.COLLECTION}
SELECT job, date_trunc('day', start_time) AS bucket,
    CASE WHEN bool_and(is_new) THEN 'insert' ELSE 'update' END AS action, {sql.METRICS}
FROM (SELECT *, false AS is_new FROM builds UNION ALL BY NAME SELECT *, true AS is_new FROM collected)
WHERE result IN ('SUCCESS', 'FAILURE', 'ABORTED')
GROUP BY job, bucket HAVING bool_or(is_new)
"""


def _replace(
    stats_df: DataFrame, output_dir: str, table: str, job: str | None
) -> DataFrame:
    """Write and return statistics already clustered by job. If `job` is given, other jobs' rows are preserved."""
    folder = BatchFolder(stats_df.sparkSession, output_dir)
    with folder.batch() as batch:
        if job is not None:
            stats_df = stats_df.union(
                folder.read(table, dict(stats_df.dtypes)).filter(f"job <> {text(job)}")
            )
        return filter_by_job(
            save_by_job(
                stats_df, batch.replace(table), get_sort_columns(table), clustered=True
            ),
            job,
        )
