"""Standalone plans for individual report steps and components. Only `report_range` writes output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.clock import DAY
from buildtally.jobs.archive import sync_archive
from buildtally.operators import reports, stats, timeseries
from buildtally.operators.timeseries import DEFAULT_RANGE_HOURS, ReportRange
from buildtally.plans import shared_sql as sql
from buildtally.plans.defaults import AS_OF
from buildtally.sources.tables import has_table, read_builds, read_report_builds
from buildtally.workspace import unique_temp_path

_BY_JOB = ["job"]


def _daily_sql(measures: str, condition: str = "true") -> str:
    return f"""
WITH {sql.BUILDS}
SELECT job, date_trunc('day', start_time) AS bucket, {measures} FROM known WHERE {condition} GROUP BY job, bucket"""


_FLAGS_SQL = "result = 'SUCCESS' AS success, result = 'FAILURE' AS failure, result = 'ABORTED' AS aborted"


def outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each build's result as three mutually exclusive flags; an unknown result sets none."""
    return stats.with_outcome_flags(
        read_builds(spark, data_dir).selectExpr("job", "number", "result")
    )


OUTCOME_FLAGS_SQL = (
    f"WITH {sql.BUILDS} SELECT job, number, result, {_FLAGS_SQL} FROM builds"
)


def analysis_frame(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Select the time, outcome, duration and agent of the builds included in reports."""
    return stats.prepare_analysis_frame(read_builds(spark, data_dir), strict)


ANALYSIS_FRAME_SQL = f"""
WITH {sql.BUILDS} SELECT job, number, start_time, result, {_FLAGS_SQL}, duration_sec, agent FROM known
"""


def successful_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful builds, which are used to compute duration percentiles."""
    return stats.filter_successful_builds(analysis_frame(spark, data_dir))


SUCCESSFUL_BUILDS_SQL = f"{ANALYSIS_FRAME_SQL} WHERE success"


def distinct_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct agents in each job's full history."""
    return stats.get_distinct_agents(read_builds(spark, data_dir))


DISTINCT_AGENTS_SQL = (
    f"WITH {sql.BUILDS} SELECT DISTINCT job, agent FROM builds WHERE agent IS NOT NULL"
)


def time_buckets(
    spark: SparkSession, data_dir: str, range_hours: int = DEFAULT_RANGE_HOURS
) -> DataFrame:
    """Assign each build to its time bucket for a report spanning `range_hours`."""
    builds = read_builds(spark, data_dir).selectExpr("job", "number", "start_time")
    return timeseries.with_time_bucket(builds, timeseries.bucket_width(range_hours))


TIME_BUCKETS_SQL = f"""
WITH {sql.BUILDS} SELECT job, number, start_time, date_trunc('day', start_time) AS bucket FROM builds
"""


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and aborted builds for each day a job ran."""
    return stats.count_outcomes(read_builds(spark, data_dir), _BY_JOB, DAY)


OUTCOME_COUNTS_SQL = _daily_sql(sql.OUTCOME_COUNTS)


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded success and failure rates for each day a job ran; null if all its builds were aborted."""
    return stats.compute_outcome_rates(read_builds(spark, data_dir), _BY_JOB, DAY)


OUTCOME_RATES_SQL = _daily_sql(
    f"""{sql.OUTCOME_COUNTS}, success + failure AS total,
    success / nullif(total, 0) * 100 AS success_pct, failure / nullif(total, 0) * 100 AS failure_pct"""
)


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean duration in seconds for each day a job ran."""
    return stats.compute_duration_stats(read_builds(spark, data_dir), _BY_JOB, DAY)


DURATION_STATS_SQL = _daily_sql(
    """min(duration_sec) AS duration_sec_min, max(duration_sec) AS duration_sec_max,
    avg(duration_sec) AS duration_sec_avg"""
)


def success_duration_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration of successful builds in minutes, per job and day."""
    return stats.compute_success_duration_avg(
        read_builds(spark, data_dir), _BY_JOB, DAY
    )


SUCCESS_DURATION_AVG_SQL = _daily_sql(
    "avg(duration_sec) / 60 AS success_duration_min_avg", "result = 'SUCCESS'"
)


def success_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p90 and p50 durations of successful builds in minutes, per job and day."""
    return stats.compute_success_duration_percentiles(
        read_builds(spark, data_dir), _BY_JOB, DAY
    )


SUCCESS_DURATION_PERCENTILES_SQL = _daily_sql(
    """quantile_cont(duration_sec, 0.9) / 60 AS success_duration_min_90th,
    quantile_cont(duration_sec, 0.5) / 60 AS success_duration_min_50th""",
    "result = 'SUCCESS'",
)


def align_success_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily outcome counts to success duration percentiles, which are null on days without a success."""
    counts = outcome_counts(spark, data_dir)
    percentiles = success_duration_percentiles(spark, data_dir)
    return stats.align_success_metrics(counts, percentiles, _BY_JOB)


ALIGN_SUCCESS_METRICS_SQL = f"""
SELECT * FROM ({OUTCOME_COUNTS_SQL}) LEFT JOIN ({SUCCESS_DURATION_PERCENTILES_SQL}) USING (job, bucket)
"""


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts for every day from a job's first build to its last; null on days without a build."""
    return timeseries.fill_gaps(outcome_counts(spark, data_dir), _BY_JOB, DAY)


GAP_FILL_SQL = f"""
WITH counts AS ({OUTCOME_COUNTS_SQL})
SELECT *
FROM (SELECT job, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 DAY)) AS bucket FROM counts GROUP BY job)
LEFT JOIN counts USING (job, bucket)
"""


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts for every day from a job's first build to its last; 0 on days without a build."""
    return timeseries.fill_null_metrics(gap_fill(spark, data_dir))


ZERO_FILL_SQL = f"""
SELECT job, bucket, coalesce(success, 0) AS success, coalesce(failure, 0) AS failure, coalesce(aborted, 0) AS aborted
FROM ({GAP_FILL_SQL})
"""


def report_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    job: str | None = None,
) -> DataFrame:
    """Return outcome counts for the buckets in the report range, reading only the matching day partitions.

    The history is archived by day in `output_dir`. Subsequent calls write only the partitions affected by new records.
    """
    if has_table(spark, data_dir, "build_history"):
        data_dir = sync_archive(
            spark, data_dir, output_dir or unique_temp_path(spark, "archive")
        ).folder.path
    period = ReportRange(as_of, range_hours)
    counts = stats.count_outcomes(
        read_report_builds(spark, data_dir, period, _BY_JOB, job), _BY_JOB, period.width
    )
    return timeseries.report_range(
        timeseries.fill_null_metrics(
            timeseries.fill_gaps(counts, _BY_JOB, period.width)
        ),
        period,
    )


REPORT_RANGE_SQL = f"{ZERO_FILL_SQL} WHERE bucket > {sql.NOW} - INTERVAL 336 HOUR"


def round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round daily rates to report precision: one decimal place, half to even."""
    return timeseries.round_metrics(outcome_rates(spark, data_dir))


ROUND_METRICS_SQL = f"""
SELECT * REPLACE (
    round_even(success_pct * 10, 0) / 10 AS success_pct, round_even(failure_pct * 10, 0) / 10 AS failure_pct
)
FROM ({OUTCOME_RATES_SQL})
"""


def overall_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    job: str | None = None,
) -> DataFrame:
    """Compute all report metrics per job and bucket."""
    period = ReportRange(as_of, range_hours)
    return stats.overall_stats(
        read_report_builds(spark, data_dir, period, _BY_JOB, job), period
    )


OVERALL_STATS_SQL = f"WITH {sql.BUILDS} SELECT * FROM {sql.report_subquery()}"


def agent_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    job: str | None = None,
) -> DataFrame:
    """Compute all report metrics per job, agent and bucket."""
    period = ReportRange(as_of, range_hours)
    return stats.agent_stats(
        read_report_builds(spark, data_dir, period, ["job", "agent"], job), period
    )


AGENT_STATS_SQL = f"WITH {sql.BUILDS} SELECT * FROM {sql.report_subquery('job, agent')} WHERE agent IS NOT NULL"


def chronological(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    job: str | None = None,
) -> DataFrame:
    """Return the job statistics sorted by job, then by time bucket."""
    return timeseries.sort_chronologically(
        overall_stats(spark, data_dir, as_of, range_hours, job), _BY_JOB
    )


CHRONOLOGICAL_SQL = f"{OVERALL_STATS_SQL} ORDER BY job, bucket"


def status_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    job: str | None = None,
) -> DataFrame:
    """Return the chart series of success and failure rates per job."""
    return reports.status_series(
        overall_stats(spark, data_dir, as_of, range_hours, job)
    )


STATUS_SERIES_SQL = (
    f"SELECT job, bucket, success_pct, failure_pct, total FROM ({OVERALL_STATS_SQL})"
)


def duration_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    job: str | None = None,
) -> DataFrame:
    """Return the chart series of p50 and p90 durations per job, in minutes."""
    return reports.duration_series(
        overall_stats(spark, data_dir, as_of, range_hours, job)
    )


DURATION_SERIES_SQL = f"""
SELECT job, bucket, success_duration_min_50th AS p50, success_duration_min_90th AS p90 FROM ({OVERALL_STATS_SQL})
"""


def agent_failure_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    job: str | None = None,
) -> DataFrame:
    """Return the chart series of failure rates per agent."""
    return reports.agent_failure_series(
        agent_stats(spark, data_dir, as_of, range_hours, job)
    )


AGENT_FAILURE_SERIES_SQL = f"""
SELECT job, agent, bucket, failure_pct, total || ' total jobs' AS label FROM ({AGENT_STATS_SQL})
"""


def agent_duration_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    job: str | None = None,
) -> DataFrame:
    """Return the chart series of p90 durations per agent, in minutes."""
    return reports.agent_duration_series(
        agent_stats(spark, data_dir, as_of, range_hours, job)
    )


AGENT_DURATION_SERIES_SQL = f"SELECT job, agent, bucket, success_duration_min_90th AS p90 FROM ({AGENT_STATS_SQL})"
