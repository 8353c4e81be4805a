"""End-to-end runs that read both response formats and both history formats and publish reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.jobs.refresh import refresh
from buildtally.jobs.single_job import REPORTED, run_job
from buildtally.operators.frames import empty_frame
from buildtally.operators.joins import salted_join
from buildtally.operators.records import GATED_BUILDS, RecordRules
from buildtally.plans import shared_sql as sql
from buildtally.plans.defaults import (
    AS_OF,
    EXAMPLE_AS_OF,
    EXAMPLE_JOB,
    EXAMPLE_RANGE_HOURS,
    EXAMPLE_ZONE,
)
from buildtally.schemas import AGENT_STATS, METRICS
from buildtally.sinks.report_store import ReportStore
from buildtally.workspace import unique_temp_path

_MIXED_FLEET = f"{sql.EARLIER_BUILDS}, {sql.LISTINGS}, {sql.COMBINED_DETAILS}, {sql.collection_ctes('earlier')}"


def _job_and_agent_stats_sql(**options: int | str) -> str:
    return f"""SELECT * FROM {sql.report_subquery("job, agent", **options)} WHERE agent IS NOT NULL
    UNION ALL BY NAME SELECT * FROM {sql.report_subquery("job", **options)}"""


def mixed_fleet_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    job: str | None = None,
    time_zone: str = GATED_BUILDS.time_zone,
    url_prefix: str = GATED_BUILDS.url_prefix,
) -> DataFrame:
    """Run one scheduled mixed-fleet refresh and return each job's status, with job and agent stats if reported."""
    output_dir = output_dir or unique_temp_path(spark, "mixed-refresh")
    rules = RecordRules(time_zone=time_zone, url_prefix=url_prefix)
    outcome_cols = ["job", "status", "stored", "added"]
    outcomes = refresh(
        spark, data_dir, output_dir, as_of, rules, job, mixed=True
    ).selectExpr(*outcome_cols)
    is_reported = f"status = '{REPORTED}'"
    reported_stats = salted_join(
        _read_published_stats(spark, output_dir, job),
        outcomes.filter(is_reported),
        ["job"],
        "agent, bucket",
    )
    all_jobs = reported_stats.unionByName(
        outcomes.filter(f"NOT {is_reported}"), allowMissingColumns=True
    )
    return all_jobs.selectExpr(*outcome_cols, "agent", "bucket", *METRICS)


MIXED_FLEET_REFRESH_SQL = f"""
WITH {_MIXED_FLEET},
options AS (SELECT job, server_url, coalesce(range_hours, 336) AS hours FROM job_settings),
every_build AS (SELECT *, false AS is_new FROM earlier UNION ALL SELECT *, true FROM collected),
outcomes AS (
    SELECT job,
        CASE WHEN job = '' OR coalesce(server_url, '') = '' THEN 'bad_options'
             WHEN job IN (SELECT job FROM lines WHERE NOT is_valid) THEN 'damaged'
             WHEN job NOT IN (SELECT job FROM listings) THEN 'no_listing'
             WHEN bool_or(result NOT IN ('SUCCESS', 'FAILURE', 'ABORTED')) THEN 'unknown_result'
             WHEN date_trunc(CASE WHEN hours <= 24 THEN 'hour' ELSE 'day' END, max(start_time))
                 > {sql.NOW} - to_hours(hours) THEN 'reported'
             ELSE 'empty' END AS status,
        count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new, hours
    FROM options LEFT JOIN every_build USING (job) GROUP BY job, server_url, hours
),
reported AS (SELECT * FROM every_build JOIN outcomes USING (job) WHERE status = 'reported'),
stats AS ({_job_and_agent_stats_sql(hours="hours", source="reported")})
SELECT job, status,
    CASE WHEN status IN ('unknown_result', 'reported', 'empty') THEN old END AS stored,
    CASE WHEN status IN ('unknown_result', 'reported', 'empty') THEN new END AS added, stats.* EXCLUDE (job)
FROM outcomes LEFT JOIN stats USING (job)
"""


def single_job_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    job: str | None = None,
    as_of: datetime | None = None,
    range_hours: int | None = None,
    time_zone: str | None = None,
    url_prefix: str = GATED_BUILDS.url_prefix,
) -> DataFrame:
    """Run the pipeline for one job with a JSON Lines history and return its job and agent stats, if reportable.

    When `job` is given, the report defaults to the two weeks ending now, in UTC. Otherwise, the example job is
    reported with its own defaults.
    """
    if job is None:
        job = EXAMPLE_JOB
        as_of = as_of or EXAMPLE_AS_OF
        time_zone = time_zone or EXAMPLE_ZONE
        range_hours = EXAMPLE_RANGE_HOURS if range_hours is None else range_hours
    output_dir = output_dir or unique_temp_path(spark, "single-job")
    rules = RecordRules(
        time_zone=time_zone or GATED_BUILDS.time_zone, url_prefix=url_prefix
    )
    status = run_job(spark, data_dir, output_dir, job, as_of, range_hours, rules)
    return (
        _read_published_stats(spark, output_dir, job)
        if status == REPORTED
        else empty_frame(spark, AGENT_STATS)
    )


SINGLE_JOB_RUN_SQL = f"""
WITH {_MIXED_FLEET},
every_build AS (
    SELECT * FROM earlier
    UNION ALL SELECT * REPLACE (timezone('{EXAMPLE_ZONE}', timezone('UTC', start_time)) AS start_time) FROM collected
),
reported AS (
    SELECT * FROM every_build SEMI JOIN listings USING (job)
    WHERE job = '{EXAMPLE_JOB}' AND job NOT IN (SELECT job FROM lines WHERE NOT is_valid)
        AND job NOT IN (SELECT job FROM every_build WHERE result NOT IN ('SUCCESS', 'FAILURE', 'ABORTED'))
)
{_job_and_agent_stats_sql(hours=EXAMPLE_RANGE_HOURS, source="reported", as_of=f"TIMESTAMP '{EXAMPLE_AS_OF}'")}
"""


def _read_published_stats(
    spark: SparkSession, output_dir: str, job: str | None
) -> DataFrame:
    """Read and union the published agent and job statistics. Job-level rows have a null agent."""
    tables = ReportStore(spark, f"{output_dir}/reports").read(
        "agent_stats", "job_stats", job=job
    )
    return tables["agent_stats"].unionByName(
        tables["job_stats"], allowMissingColumns=True
    )
