"""Plans for published and ad hoc reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.literals import timestamp_literal
from buildtally.jobs.publish import JOB_AGENT_KEYS, publish_history, publish_view
from buildtally.operators import reports, requests
from buildtally.operators.stats import compute_outcome_rates
from buildtally.operators.timeseries import (
    DEFAULT_RANGE_HOURS,
    ReportRange,
    report_range,
    round_metrics,
    fill_null_metrics,
)
from buildtally.plans import shared_sql as sql
from buildtally.plans.defaults import AS_OF, EARLIER_AS_OF
from buildtally.sinks.batches import new_version
from buildtally.sinks.report_store import ReportStore
from buildtally.sources.tables import (
    read_builds,
    read_builds_since,
    read_history,
    read_range_view,
    read_table,
)
from buildtally.workspace import unique_temp_path


def report_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    job: str | None = None,
) -> DataFrame:
    """Publish each job's report as tables, then read back and return the data points of the four charts."""
    store = _open_report_store(spark, output_dir)
    period = ReportRange(as_of, range_hours)
    publish_view(
        store,
        read_range_view(
            spark, data_dir, period.start, JOB_AGENT_KEYS, job, idle_series=True
        ),
        period,
    )
    return reports.unpivot_charts(store.read(*reports.CHART_SERIES, job=job))


REPORT_PUBLISH_SQL = f"""
WITH {sql.BUILDS}
SELECT job, NULL::VARCHAR AS agent, unnest(['total', 'success_pct', 'failure_pct', 'p50', 'p90']) AS series, bucket,
    unnest([total, success_pct, failure_pct, success_duration_min_50th, success_duration_min_90th]) AS value,
    NULL::VARCHAR AS label
FROM {sql.report_subquery()}
UNION ALL
SELECT job, agent, unnest(['failure_pct', 'p90']), bucket, unnest([failure_pct, success_duration_min_90th]),
    unnest([total || ' total jobs', NULL])
FROM {sql.report_subquery("job, agent")} WHERE agent IS NOT NULL
"""


def report_republish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier: datetime = EARLIER_AS_OF,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish all reports as of `earlier`, republish jobs with a server at `as_of`, and return the current stats."""
    store = _open_report_store(spark, output_dir)
    history = read_history(spark, data_dir)
    jobs_to_refresh = (
        reports.resolve_job_options(read_table(spark, data_dir, "job_settings"))
        .filter("has_server")
        .selectExpr("job")
    )
    for time, jobs in ((earlier, None), (as_of, jobs_to_refresh)):
        publish_history(
            store,
            history,
            ReportRange(time),
            jobs,
            counts=f"end_time <= {timestamp_literal(time)}",
        )
    tables = store.read("header", "job_stats")
    stats_with_header = tables["job_stats"].join(tables["header"], "job")
    return stats_with_header.selectExpr(
        "job", "bucket", "generated_at AS as_of", "success", "failure", "aborted"
    )


def _report_as_of_sql(time: datetime) -> str:
    as_of = f"TIMESTAMP '{time}'"
    subquery = sql.report_subquery(
        source=f"(SELECT * FROM known WHERE end_time <= {as_of})", as_of=as_of
    )
    return f"SELECT job, bucket, {as_of} AS as_of, success, failure, aborted FROM {subquery}"


REPORT_REPUBLISH_SQL = f"""
WITH {sql.BUILDS}, refreshed AS (SELECT job FROM job_settings WHERE server_url <> '')
{_report_as_of_sql(EARLIER_AS_OF)} ANTI JOIN refreshed USING (job)
UNION ALL
{_report_as_of_sql(AS_OF)} SEMI JOIN refreshed USING (job)
"""


def latest_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    job: str | None = None,
) -> DataFrame:
    """Return the outcome counts and rates of each job's latest bucket."""
    period = ReportRange(as_of, range_hours)
    recent_builds = read_builds_since(spark, data_dir, period.start, job)
    rates = report_range(
        compute_outcome_rates(recent_builds, ["job"], period.width), period
    )
    return fill_null_metrics(round_metrics(reports.latest_summary(rates)))


LATEST_SUMMARY_SQL = f"""
WITH {sql.BUILDS}
SELECT job, bucket, success, failure, success_pct, failure_pct FROM {sql.report_subquery()}
QUALIFY bucket = max(bucket) OVER (PARTITION BY job)
"""


def report_headers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the report header for each runnable job: title, bucket width, period and generation time."""
    jobs = reports.resolve_job_options(
        read_table(spark, data_dir, "job_settings")
    ).filter("runnable")
    return reports.build_report_headers(jobs, ReportRange(as_of, hours=None))


REPORT_HEADERS_SQL = f"""
SELECT job, span AS range_hours, CASE WHEN span <= 24 THEN 'hour' ELSE 'day' END AS width,
    job || ' for last ' || CASE WHEN span <= 24 THEN span || ' hours' ELSE (span // 24) || ' days' END AS title,
    strftime({sql.NOW} - to_hours(span), '%H:%M:%S %d-%b-%Y') AS range_start,
    strftime({sql.NOW}, '%H:%M:%S %d-%b-%Y') AS range_end, {sql.NOW} AS generated_at
FROM (SELECT job, coalesce(range_hours, 336) AS span FROM job_settings WHERE job <> '' AND server_url <> '')
"""


def requested_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each requested report as of its request time, quarantining requests without a job."""
    report_requests = read_table(spark, data_dir, "report_requests")
    with new_version(
        spark, output_dir or unique_temp_path(spark, "requests")
    ) as path_for:
        requests.find_invalid_requests(report_requests).write.parquet(
            path_for("requests_without_job")
        )
    return requests.requested_reports(report_requests, read_builds(spark, data_dir))


REQUESTED_REPORTS_SQL = f"""
WITH {sql.BUILDS}
SELECT request_id, r.job, {sql.OUTCOME_COUNTS},
    coalesce(100 * failure / nullif(success + failure, 0), 0) AS failure_pct
FROM (SELECT *, coalesce(range_hours, 336) AS span FROM report_requests WHERE job <> '') r
LEFT JOIN known b ON b.job = r.job AND end_time <= requested_at
    AND date_trunc(CASE WHEN span <= 24 THEN 'hour' ELSE 'day' END, start_time) > requested_at - to_hours(span)
GROUP BY request_id, r.job
"""


def _open_report_store(spark: SparkSession, output_dir: str | None) -> ReportStore:
    return ReportStore(
        spark, f"{output_dir or unique_temp_path(spark, 'publish')}/reports"
    )
