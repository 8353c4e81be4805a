"""Queries that ingest builds from the server's job listings and build detail responses."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.clock import HOUR
from buildtally.jobs.collect import collect, backfill_daily, collect_into_files
from buildtally.jobs.collector import DAYS_PER_BATCH, Collector
from buildtally.jobs.decode import store_details, store_listings
from buildtally.jobs.intake import open_combined_history, open_fleet
from buildtally.jobs.refresh import refresh
from buildtally.operators import listings, records
from buildtally.operators.history import one_per_build
from buildtally.operators.records import GATED_BUILDS, RecordRules
from buildtally.operators.timeseries import with_time_bucket
from buildtally.plans import shared_sql as sql
from buildtally.plans.defaults import AS_OF
from buildtally.sinks.batches import new_version
from buildtally.sinks.history_files import HistoryFiles
from buildtally.sinks.history_table import HistoryTable
from buildtally.sources.answers import USABLE, summarize_details
from buildtally.sources.tables import (
    HISTORY_FILES,
    read_details,
    read_earlier_history,
    read_listings,
    read_table,
)
from buildtally.workspace import unique_temp_path


def refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    job: str | None = None,
    time_zone: str = GATED_BUILDS.time_zone,
    url_prefix: str = GATED_BUILDS.url_prefix,
) -> DataFrame:
    """Run the full scheduled refresh (collect, append and report), and return one status row per configured job."""
    rules = RecordRules(time_zone=time_zone, url_prefix=url_prefix)
    return refresh(
        spark,
        data_dir,
        output_dir or unique_temp_path(spark, "refresh"),
        as_of,
        rules,
        job,
    )


REFRESH_RUN_SQL = f"""
WITH {sql.BUILDS}, {sql.COLLECTION},
options AS (SELECT job, server_url, coalesce(range_hours, 336) AS span FROM job_settings),
placed AS (
    SELECT *, date_trunc(CASE WHEN span <= 24 THEN 'hour' ELSE 'day' END, start_time) AS bucket,
        bucket = max(bucket) OVER (PARTITION BY job) AS is_last
    FROM (SELECT job, result, start_time, false AS is_new FROM builds
          UNION ALL SELECT job, result, start_time, true FROM collected)
    JOIN options USING (job)
),
outcomes AS (
    SELECT job,
        CASE WHEN job = '' OR coalesce(server_url, '') = '' THEN 'bad_options'
             WHEN job NOT IN (SELECT job FROM listings) THEN 'no_listing'
             WHEN bool_or(result NOT IN ('SUCCESS', 'FAILURE', 'ABORTED')) THEN 'unknown_result'
             WHEN max(bucket) > {sql.NOW} - to_hours(span) THEN 'reported'
             ELSE 'empty' END AS status,
        count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new, max(bucket) AS latest,
        count(*) FILTER (is_last AND result = 'SUCCESS') AS passed,
        count(*) FILTER (is_last AND result = 'FAILURE') AS failed
    FROM options LEFT JOIN (SELECT * EXCLUDE (server_url, span) FROM placed) USING (job)
    GROUP BY job, server_url, span
)
SELECT job, status,
    CASE WHEN status NOT IN ('bad_options', 'no_listing') THEN old END AS stored,
    CASE WHEN status NOT IN ('bad_options', 'no_listing') THEN new END AS added,
    CASE WHEN status = 'reported' THEN latest END AS last_bucket,
    CASE WHEN status = 'reported' THEN passed END AS success,
    CASE WHEN status = 'reported' THEN failed END AS failure
FROM outcomes
"""


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_zone: str = GATED_BUILDS.time_zone,
    url_prefix: str = GATED_BUILDS.url_prefix,
) -> DataFrame:
    """Append listed, finished builds that are not yet in the history, and return the new records."""
    rules = RecordRules(time_zone=time_zone, url_prefix=url_prefix)
    history = open_combined_history(
        spark, data_dir, _resolve_history_path(spark, output_dir)
    )
    return collect(history, data_dir, rules)


INGEST_INCREMENTAL_SQL = f"WITH {sql.COLLECTION} SELECT * FROM collected"


def ingest_first_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_zone: str = GATED_BUILDS.time_zone,
    url_prefix: str = GATED_BUILDS.url_prefix,
) -> DataFrame:
    """Backfill an empty history table and return its builds."""
    rules = RecordRules(time_zone=time_zone, url_prefix=url_prefix)
    history = HistoryTable(spark, _resolve_history_path(spark, output_dir))
    collect(history, data_dir, rules)
    return history.builds()


INGEST_FIRST_RUN_SQL = f"""
WITH {sql.LISTINGS}, {sql.fetch_ctes()}
SELECT * FROM records
SEMI JOIN (SELECT job, unnest(coalesce(every, latest)) AS number FROM listings) USING (job, number)
"""


def ingest_history_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_zone: str = GATED_BUILDS.time_zone,
    url_prefix: str = GATED_BUILDS.url_prefix,
) -> DataFrame:
    """Ingest raw responses into per-job JSON Lines files. Jobs with a corrupt file go to `damaged_jobs` instead."""
    output_dir = output_dir or unique_temp_path(spark, "collect-files")
    history_files = HistoryFiles(spark, f"{output_dir}/{HISTORY_FILES}")
    rules = RecordRules(time_zone=time_zone, url_prefix=url_prefix)
    result = collect_into_files(history_files, data_dir, rules)
    with new_version(spark, f"{output_dir}/left_out") as path_for:
        result.damaged_jobs.write.parquet(path_for("damaged_jobs"))
    return result.added


INGEST_HISTORY_FILES_SQL = f"""
WITH {sql.LINES}, {sql.LISTINGS}, {sql.RESPONSES}, {sql.fetch_ctes("answered")}, {sql.collection_ctes("lines")}
SELECT * FROM collected WHERE job NOT IN (SELECT job FROM lines WHERE NOT is_valid)
"""


def ingest_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date = date.max,
    time_zone: str = GATED_BUILDS.time_zone,
    url_prefix: str = GATED_BUILDS.url_prefix,
) -> DataFrame:
    """Run a resumable daily backfill, and return the audit counts of added and stored builds."""
    rules = RecordRules(time_zone=time_zone, url_prefix=url_prefix)
    history = open_combined_history(
        spark, data_dir, _resolve_history_path(spark, output_dir)
    )
    return backfill_daily(history, data_dir, until, rules)


INGEST_RESUME_SQL = f"""
WITH {sql.LISTINGS}, {sql.fetch_ctes()},
due AS (
    SELECT job, number, greatest(min(e.fetched_at), min(f.fetched_at))::DATE AS run_day
    FROM entries e JOIN fetches f USING (job, number) ANTI JOIN build_history USING (job, number)
    WHERE storable GROUP BY job, number
)
SELECT job, run_day, count(*) AS added,
    (SELECT count(DISTINCT number) FROM build_history h WHERE h.job = due.job)
        + (SELECT count(*) FROM due d WHERE d.job = due.job AND d.run_day <= due.run_day) AS stored
FROM due GROUP BY job, run_day
"""


def ingest_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date = date.max,
    days_at_once: int = DAYS_PER_BATCH,
    time_zone: str = GATED_BUILDS.time_zone,
    url_prefix: str = GATED_BUILDS.url_prefix,
) -> DataFrame:
    """Ingest in daily runs without reprocessing completed work, and return the outcome of every response."""
    fleet = open_fleet(
        spark, data_dir, _resolve_history_path(spark, output_dir), mixed=True
    )
    collector = Collector(
        fleet.history, RecordRules(time_zone=time_zone, url_prefix=url_prefix)
    )
    collector.run_daily(data_dir, until, days_at_once)
    return collector.ledger()


INGEST_LEDGER_SQL = f"""
WITH {sql.EARLIER_BUILDS}, {sql.LISTINGS}, {sql.COMBINED_DETAILS},
received AS (
    SELECT [0, fetch_id] AS fetch_id, job, number, fetched_at::DATE AS run_day FROM build_details
    UNION SELECT [1, response_id], job, number, fetched_at::DATE FROM detail_responses
),
qualifying AS (SELECT * FROM received SEMI JOIN (SELECT * FROM fetches WHERE storable) USING (fetch_id)),
storing AS (
    SELECT job, number, greatest(min(fetched_at)::DATE, min(run_day)) AS stored_on
    FROM entries JOIN qualifying USING (job, number) GROUP BY job, number
),
suppliers AS (
    SELECT job, number, stored_on, min(fetch_id) AS supplier
    FROM storing JOIN qualifying USING (job, number) WHERE run_day <= stored_on GROUP BY ALL
)
SELECT ['decoded', 'raw'][fetch_id[1] + 1] AS source, fetch_id[2] AS answer_id, job, number,
    CASE WHEN is_old OR stored_on < run_day THEN 'skipped'
         WHEN qualifies IS NULL THEN 'rejected'
         WHEN fetch_id = supplier THEN 'stored'
         WHEN supplier IS NOT NULL THEN 'duplicate'
         ELSE 'pending' END AS fate,
    CASE WHEN fate IN ('skipped', 'rejected') THEN run_day ELSE stored_on END AS settled_day
FROM received LEFT JOIN suppliers USING (job, number)
LEFT JOIN (SELECT job, number, true AS is_old FROM earlier) USING (job, number)
LEFT JOIN (SELECT fetch_id, true AS qualifies FROM qualifying) USING (fetch_id)
"""


def ingest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why each listed build is or is not ingested."""
    return listings.ingest_decisions(
        read_listings(spark, data_dir),
        read_details(spark, data_dir),
        read_earlier_history(spark, data_dir),
    )


INGEST_DECISIONS_SQL = f"""
WITH {sql.COLLECTION}
SELECT job, number,
    CASE WHEN bool_or(is_stored) THEN 'stored'
         WHEN count(fetch_id) = 0 THEN 'awaiting_detail'
         WHEN NOT bool_or(finished) THEN 'unfinished'
         WHEN NOT bool_or(finished AND coalesce(queue, '') <> '') THEN 'no_queue'
         WHEN NOT bool_or(storable) THEN 'no_timestamp'
         ELSE 'new' END AS decision,
    count(DISTINCT fetch_id) AS fetches
FROM listed LEFT JOIN fetches USING (job, number)
LEFT JOIN (SELECT job, number, true AS is_stored FROM build_history) USING (job, number)
GROUP BY job, number
"""


def poll_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs to poll next: each job's listing, plus listed builds not yet known to be finished."""
    return listings.poll_requests(
        read_table(spark, data_dir, "job_settings"),
        read_listings(spark, data_dir),
        read_details(spark, data_dir),
        read_earlier_history(spark, data_dir),
    )


POLL_REQUESTS_SQL = f"""
WITH {sql.COLLECTION},
jobs AS (
    SELECT job, rtrim(server_url, '/') || '/job/' || replace(replace(url_encode(job), '%2A', '*'), '~', '%7E') AS url
    FROM job_settings WHERE job <> '' AND server_url <> ''
)
SELECT job, NULL::BIGINT AS number,
    url || '/api/json' || CASE WHEN job IN (SELECT job FROM build_history) THEN '' ELSE '?tree=allBuilds[number]' END
        AS url
FROM jobs
UNION ALL
SELECT job, number, url || '/' || number || '/api/json'
FROM listed JOIN jobs USING (job) ANTI JOIN build_history USING (job, number)
ANTI JOIN (SELECT * FROM fetches WHERE finished) USING (job, number)
"""


def listing_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the build numbers listed for each job. Invalid listings are quarantined with a reason."""
    listings_df = store_listings(
        spark, data_dir, output_dir or unique_temp_path(spark, "listings")
    )
    return listings.summarize_listed_builds(listings_df.filter(USABLE))


LISTING_SCAN_SQL = f"""
WITH {sql.LISTINGS}
SELECT job, number, count(DISTINCT listing_id) AS listings, min(fetched_at) AS first_listed_at,
    max(fetched_at) AS last_listed_at, bool_or(in_full) AS in_full_listing
FROM entries GROUP BY job, number
"""


def detail_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw build detail responses into a typed table, quarantining failed or malformed ones with their bodies."""
    return summarize_details(
        store_details(spark, data_dir, output_dir or unique_temp_path(spark, "details"))
    )


DETAIL_SCAN_SQL = f"""
WITH {sql.RESPONSES}
SELECT response_id, job, number, status, result, duration_ms, timestamp_ms, built_on,
    CASE WHEN status = 'ok' THEN coalesce(len(actions), 0)::INTEGER END AS action_count,
    CASE WHEN status = 'ok' THEN coalesce(list_sum(list_transform(actions, lambda a: len(a.parameters))), 0)::INTEGER
        END AS parameter_count
FROM answers
"""


def build_records_all_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return build records for all trigger types, including manual builds, reading parameters from any action."""
    return records.get_fetched_records(
        read_details(spark, data_dir), records.ALL_TRIGGERS
    )


BUILD_RECORDS_ALL_TRIGGERS_SQL = f"""
WITH {sql.fetch_ctes(parameters="flatten(list_transform(actions, lambda a: a.parameters))")}
SELECT {sql.RECORD_COLUMNS} FROM fetches WHERE timed
QUALIFY row_number() OVER (PARTITION BY job, number ORDER BY fetch_id) = 1
"""


def carry_project(
    spark: SparkSession, data_dir: str, order_by: str = "number"
) -> DataFrame:
    """Return each queued build's project, forward-filling missing values from the job's earlier finished builds."""
    filled_df = records.carry_project(read_details(spark, data_dir), order_by=order_by)
    return records.filter_queued_builds(filled_df).selectExpr(
        "job", "number", "project", "from_number"
    )


CARRY_PROJECT_SQL = f"""
WITH {sql.fetch_ctes()},
firsts AS (
    SELECT * FROM fetches WHERE finished QUALIFY row_number() OVER (PARTITION BY job, number ORDER BY fetch_id) = 1
)
SELECT b.job, b.number, source.project, source.number AS from_number
FROM firsts b ASOF LEFT JOIN (SELECT * FROM firsts WHERE project IS NOT NULL) source
    ON b.job = source.job AND b.number >= source.number
WHERE b.queue <> ''
"""


def build_times_local(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/Dublin"
) -> DataFrame:
    """Return each finished build's timestamps and start hour in the collector's time zone; null if out of range."""
    fetches_df = one_per_build(
        records.filter_timed_builds(read_details(spark, data_dir)), "fetch_id"
    )
    bucketed_df = with_time_bucket(
        records.with_build_times(fetches_df, time_zone), HOUR
    )
    return bucketed_df.selectExpr(
        "job", "number", "start_time", "end_time", "duration_sec", "bucket"
    )


BUILD_TIMES_LOCAL_SQL = f"""
WITH {sql.fetch_ctes()}
SELECT *, date_trunc('hour', start_time) AS bucket
FROM (
    SELECT job, number, timezone('Europe/Dublin', timezone('UTC', start_time)) AS start_time,
        timezone('Europe/Dublin', timezone('UTC', end_time)) AS end_time, duration_sec
    FROM fetches WHERE timed QUALIFY row_number() OVER (PARTITION BY job, number ORDER BY fetch_id) = 1
)
"""


def _resolve_history_path(spark: SparkSession, output_dir: str | None) -> str:
    return f"{output_dir or unique_temp_path(spark, 'collect')}/history"
