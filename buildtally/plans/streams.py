"""Streaming jobs, backfilled from the input tables in several micro-batches.

Rerunning a query with the same `output_dir` processes the rows added since the previous run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.clock import HOUR
from buildtally.operators.records import GATED_BUILDS, RecordRules
from buildtally.operators.timeseries import DEFAULT_RANGE_HOURS
from buildtally.plans import shared_sql as sql
from buildtally.plans.defaults import AS_OF
from buildtally.sources.arrivals import get_table_version
from buildtally.sources.tables import read_earlier_history
from buildtally.streaming.collection import (
    LiveBuildStatus,
    LiveIngest,
    LiveListedDetails,
    LiveRefresh,
)
from buildtally.streaming.counting import DEFAULT_LATENESS_HOURS, LiveHourlyCounts
from buildtally.streaming.landing import backfill
from buildtally.streaming.restating import LiveAgentAlerts, LiveBrokenJobs, LiveStats
from buildtally.workspace import unique_temp_path


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_zone: str = GATED_BUILDS.time_zone,
    url_prefix: str = GATED_BUILDS.url_prefix,
) -> DataFrame:
    """Ingest each finished build from the stream exactly once, including builds first seen while running."""
    version = get_table_version(spark, data_dir, "build_history")
    base_history = read_earlier_history(spark, data_dir)
    rules = RecordRules(time_zone=time_zone, url_prefix=url_prefix)
    job = LiveIngest(
        spark,
        output_dir or unique_temp_path(spark, "live-ingest"),
        base_history,
        rules,
        version,
    )
    return backfill(job, data_dir, "build_details")


STREAM_INGEST_SQL = f"WITH {sql.fetch_ctes()} SELECT * FROM records ANTI JOIN build_history USING (job, number)"


def stream_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
    time_zone: str = GATED_BUILDS.time_zone,
    url_prefix: str = GATED_BUILDS.url_prefix,
) -> DataFrame:
    """Run the end-to-end refresh as a stream: ingest raw server responses into the history and update the reports."""
    rules = RecordRules(time_zone=time_zone, url_prefix=url_prefix)
    job = LiveRefresh(
        spark,
        output_dir or unique_temp_path(spark, "live-refresh"),
        lambda: as_of,
        range_hours,
        rules,
    )
    stats_df = backfill(job, data_dir, "detail_responses")
    return stats_df.selectExpr(
        "job", "bucket", "success", "failure", "aborted", "success_duration_min_90th"
    )


STREAM_REFRESH_SQL = f"""
WITH {sql.RESPONSES}, {sql.fetch_ctes("answered")},
known AS (SELECT * FROM records WHERE result IN ('SUCCESS', 'FAILURE', 'ABORTED'))
SELECT job, bucket, success, failure, aborted, success_duration_min_90th FROM {sql.report_subquery()}
"""


def stream_listed_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the listing and fetch streams, emitting a build once both sides have arrived, in either order."""
    job = LiveListedDetails(spark, output_dir or unique_temp_path(spark, "live-listed"))
    return backfill(job, data_dir, "job_listings", "build_details")


STREAM_LISTED_DETAILS_SQL = f"""
WITH {sql.LISTINGS}, {sql.fetch_ctes()}
SELECT job, number, listing_id, fetch_id, result, greatest(e.fetched_at, f.fetched_at) AS ready_at
FROM entries e JOIN fetches f USING (job, number) WHERE finished
QUALIFY row_number() OVER (PARTITION BY job, number ORDER BY listing_id, fetch_id) = 1
"""


def stream_build_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each build's current state (running or finished) from repeated fetches."""
    return backfill(
        LiveBuildStatus(spark, output_dir or unique_temp_path(spark, "live-status")),
        data_dir,
        "build_details",
    )


STREAM_BUILD_STATUS_SQL = f"""
WITH {sql.fetch_ctes()}
SELECT job, number, CASE WHEN bool_or(finished) THEN 'finished' ELSE 'running' END AS state,
    arg_min(result, fetch_id) FILTER (finished) AS result,
    arg_min(duration_ms, fetch_id) FILTER (finished) AS duration_ms,
    count(DISTINCT fetch_id) AS fetches, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM fetches GROUP BY job, number
"""


def stream_job_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily statistics per job, recomputing any day with late records regardless of its age."""
    return backfill(
        LiveStats(spark, output_dir or unique_temp_path(spark, "live-stats")),
        data_dir,
        "build_history",
    )


STREAM_JOB_STATS_SQL = f"""
WITH {sql.BUILDS} SELECT job, date_trunc('day', start_time) AS bucket, {sql.METRICS} FROM known GROUP BY job, bucket
"""


def stream_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update statistics at the finest grain: per job, agent and hour."""
    job = LiveStats(
        spark,
        output_dir or unique_temp_path(spark, "live-agent-stats"),
        ("job", "agent"),
        HOUR,
    )
    return backfill(job, data_dir, "build_history")


STREAM_STATS_SQL = f"""
WITH {sql.BUILDS}
SELECT job, agent, date_trunc('hour', start_time) AS bucket, {sql.METRICS}
FROM known WHERE agent IS NOT NULL GROUP BY job, agent, bucket
"""


def stream_broken_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of currently failing jobs, correcting it when records arrive late."""
    return backfill(
        LiveBrokenJobs(spark, output_dir or unique_temp_path(spark, "live-broken")),
        data_dir,
        "build_history",
    )


STREAM_BROKEN_JOBS_SQL = f"""
WITH {sql.BUILDS},
marked AS (
    SELECT *, bool_and(result = 'FAILURE') OVER (PARTITION BY job ORDER BY start_time DESC, number DESC) AS in_tail
    FROM decided
)
SELECT job, count(*) FILTER (in_tail) AS failures, min(start_time) FILTER (in_tail) AS broken_at,
    last(number ORDER BY start_time, number) FILTER (result = 'SUCCESS') AS last_success_number
FROM marked GROUP BY job HAVING failures > 0
"""


def stream_agent_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise and retract alerts for agents on which most builds fail within a six-hour sliding window."""
    return backfill(
        LiveAgentAlerts(spark, output_dir or unique_temp_path(spark, "live-alerts")),
        data_dir,
        "build_history",
    )


STREAM_AGENT_ALERTS_SQL = f"""
WITH {sql.BUILDS}
SELECT agent, date_trunc('hour', start_time) - to_hours(back) AS window_start,
    count(*) FILTER (result = 'SUCCESS') AS success, count(*) FILTER (result = 'FAILURE') AS failure,
    count(DISTINCT job) FILTER (result = 'FAILURE') AS failed_jobs
FROM (SELECT *, unnest(range(6)) AS back FROM decided WHERE agent IS NOT NULL)
GROUP BY agent, window_start HAVING failure >= 3 AND failure > success
"""


def stream_counts_lateness_limit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_hours: int = DEFAULT_LATENESS_HOURS,
) -> DataFrame:
    """Count build outcomes per hour, limiting allowed lateness to keep state bounded."""
    job = LiveHourlyCounts(
        spark, output_dir or unique_temp_path(spark, "live-counts"), lateness_hours
    )
    return backfill(job, data_dir, "build_history")
