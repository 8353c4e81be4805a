"""Data quality checks for build ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.operators import audits
from buildtally.operators.timeseries import DEFAULT_RANGE_HOURS, ReportRange
from buildtally.plans import shared_sql as sql
from buildtally.plans.defaults import AS_OF
from buildtally.sources.answers import decode_listings
from buildtally.sources.tables import (
    read_builds,
    read_details,
    read_history,
    read_listings,
    read_table,
)


def agent_roster(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
) -> DataFrame:
    """List every agent each job has used, flagging whether it was active in the report range."""
    return audits.agent_roster(
        read_builds(spark, data_dir), ReportRange(as_of, range_hours)
    )


AGENT_ROSTER_SQL = f"""
WITH {sql.BUILDS}
SELECT job, agent, count(*) AS builds, min(start_time) AS first_start, max(start_time) AS last_start,
    last_start >= ({sql.NOW})::DATE - 13 AS recent
FROM builds WHERE agent IS NOT NULL GROUP BY job, agent
"""


def parameter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile build parameters by job and action to find builds that the collector's rules miss."""
    return audits.parameter_profile(read_details(spark, data_dir))


PARAMETER_PROFILE_SQL = """
WITH latest AS (
    SELECT * FROM build_details QUALIFY row_number() OVER (PARTITION BY job, number ORDER BY fetch_id DESC) = 1
),
lists AS (
    SELECT job, number, generate_subscripts(actions, 1) - 1 AS action_index, unnest(actions).parameters AS parameters
    FROM latest
)
SELECT job, action_index::INTEGER AS action_index, entry.name AS name, count(*) AS entries,
    count(DISTINCT number) AS builds, count(*) FILTER (coalesce(entry.value, '') = '') AS empty_values,
    count(DISTINCT entry.value) AS distinct_values
FROM (SELECT job, number, action_index, unnest(parameters) AS entry FROM lists)
WHERE entry.name IS NOT NULL GROUP BY ALL
"""


def build_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find build number gaps in each job's history, and count the missing builds that the server has listed."""
    return audits.build_number_gaps(
        read_history(spark, data_dir), read_listings(spark, data_dir)
    )


BUILD_NUMBER_GAPS_SQL = f"""
WITH {sql.BUILDS}, {sql.LISTINGS},
gaps AS (
    SELECT job, number + 1 AS first_missing, lead(number) OVER (PARTITION BY job ORDER BY number) - 1 AS last_missing
    FROM builds QUALIFY last_missing >= first_missing
)
SELECT g.job, first_missing, last_missing, last_missing - first_missing + 1 AS missing, count(DISTINCT number) AS listed
FROM gaps g LEFT JOIN entries e ON e.job = g.job AND number BETWEEN first_missing AND last_missing
GROUP BY ALL
"""


def history_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's ingestion backlog, and whether builds aged out of the listing before being ingested."""
    listings_df = decode_listings(read_table(spark, data_dir, "job_listings"))
    return audits.history_freshness(listings_df, read_history(spark, data_dir))


HISTORY_FRESHNESS_SQL = f"""
WITH {sql.LISTINGS},
newest AS (SELECT job, arg_max(latest, listing_id) AS numbers FROM listings WHERE len(latest) > 0 GROUP BY job),
kept AS (SELECT job, max(number) AS last_stored FROM build_history GROUP BY job)
SELECT job, last_stored, list_max(numbers) AS last_listed,
    len(list_filter(list_distinct(numbers), lambda n: last_stored IS NULL OR n > last_stored)) AS backlog,
    CASE WHEN numbers IS NULL THEN 'unlisted' WHEN last_stored IS NULL THEN 'new'
         WHEN list_min(numbers) > last_stored + 1 THEN 'overrun' WHEN backlog > 0 THEN 'behind'
         ELSE 'current' END AS state
FROM (SELECT job FROM job_listings UNION SELECT job FROM build_history)
LEFT JOIN newest USING (job) LEFT JOIN kept USING (job)
"""


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from build completion to its first finished fetch, against the five-minute refresh interval."""
    return audits.ingest_lag(read_details(spark, data_dir))


INGEST_LAG_SQL = f"""
WITH {sql.fetch_ctes()}
SELECT job, fetched_at::DATE AS day, count(*) AS builds, count(*) FILTER (lag_ms > 300000) AS late,
    quantile_cont(lag_ms, 0.5) AS p50_ms, quantile_cont(lag_ms, 0.9) AS p90_ms, max(lag_ms) AS max_ms
FROM (
    SELECT *, epoch_us(fetched_at) // 1000 - timestamp_ms - duration_ms AS lag_ms FROM fetches WHERE timed
    QUALIFY row_number() OVER (PARTITION BY job, number ORDER BY fetch_id) = 1
)
GROUP BY ALL
"""


def overdue_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find builds that, as of their latest fetch, were still running past their job's p90 duration."""
    return audits.overdue_builds(
        read_history(spark, data_dir), read_details(spark, data_dir)
    )


OVERDUE_BUILDS_SQL = f"""
WITH {sql.BUILDS}, {sql.fetch_ctes()},
unfinished AS (
    SELECT job, number, agent, floor((epoch_us(fetched_at) - 1000 * timestamp_ms) / 1e6)::BIGINT AS running_sec
    FROM fetches ANTI JOIN builds USING (job, number)
    QUALIFY NOT bool_or(finished) OVER (PARTITION BY job, number)
        AND row_number() OVER (PARTITION BY job, number ORDER BY fetch_id DESC) = 1
),
usual AS (
    SELECT job, round(quantile_cont(duration_sec, 0.9), 1) AS p90_sec FROM builds WHERE result = 'SUCCESS' GROUP BY job
)
SELECT * FROM unfinished JOIN usual USING (job) WHERE running_sec > p90_sec
"""


def record_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between stored records, which are never refreshed, and the server's latest responses."""
    return audits.record_drift(
        read_history(spark, data_dir), read_details(spark, data_dir)
    )


RECORD_DRIFT_SQL = f"""
WITH {sql.BUILDS}, {sql.fetch_ctes()},
latest AS (
    SELECT * FROM fetches WHERE finished QUALIFY row_number() OVER (PARTITION BY job, number ORDER BY fetch_id DESC) = 1
)
SELECT * FROM (
    SELECT job, number, unnest(['result', 'duration_sec', 'agent']) AS field,
        unnest([b.result, b.duration_sec::VARCHAR, b.agent]) AS stored_value,
        unnest([f.result, f.duration_sec::VARCHAR, f.agent]) AS fetched_value
    FROM builds b JOIN latest f USING (job, number)
)
WHERE stored_value IS DISTINCT FROM fetched_value
"""
