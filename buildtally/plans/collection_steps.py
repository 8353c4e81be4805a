"""Individual ingestion steps, for debugging where a build was dropped or how its values were derived."""

from pyspark.sql import DataFrame, SparkSession

from buildtally.jobs.collect import append_new_records
from buildtally.jobs.intake import open_combined_history
from buildtally.operators import history, listings, records
from buildtally.operators.number_ranges import filter_unstored
from buildtally.plans import shared_sql as sql
from buildtally.sources import history_lines
from buildtally.sources.tables import (
    read_builds,
    read_details,
    read_earlier_history,
    read_history_lines,
    read_listings,
)
from buildtally.workspace import unique_temp_path

_FETCH = ("fetch_id", "job", "number")
_FETCH_FIELDS = (
    *_FETCH,
    "fetched_at",
    "result",
    "duration_ms",
    "timestamp_ms",
    "built_on",
)


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid records in the history files, including superseded ones, in the history table schema."""
    return history_lines.get_valid_records(
        history_lines.decode_lines(read_history_lines(spark, data_dir))
    )


HISTORY_SCAN_SQL = (
    f"WITH {sql.LINES} SELECT line_id, {sql.RECORD_COLUMNS} FROM lines WHERE is_valid"
)


def parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the start and end timestamps of each history line. Missing or invalid values become null."""
    fields_df = history_lines.parse_line_fields(read_history_lines(spark, data_dir))
    return history_lines.parse_times(fields_df).selectExpr(
        "line_id", "job", "start_time", "end_time"
    )


PARSE_TIMES_SQL = (
    f"WITH {sql.LINES} SELECT line_id, job, start_time, end_time FROM lines"
)


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored record for each build."""
    return read_builds(spark, data_dir)


LATEST_RECORDS_SQL = f"WITH {sql.BUILDS} SELECT * FROM builds"


def listed_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion candidates: recent builds for a known job, all builds for a new job."""
    return listings.get_listed_builds(
        read_listings(spark, data_dir), read_earlier_history(spark, data_dir)
    )


LISTED_BUILDS_SQL = f"WITH {sql.COLLECTION} SELECT * FROM listed"


def new_builds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the listed builds that are not yet stored, whose details a poller should fetch.

    Builds are looked up in the index of stored build numbers under `output_dir`, which may belong to a collector.
    """
    store = open_combined_history(
        spark, data_dir, f"{output_dir or unique_temp_path(spark, 'index')}/history"
    )
    store.keep_index()
    index_df = store.index()
    return filter_unstored(
        listings.get_listed_builds(read_listings(spark, data_dir), index_df), index_df
    )


NEW_BUILDS_SQL = f"WITH {sql.COLLECTION} SELECT * FROM listed ANTI JOIN build_history USING (job, number)"


def listed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetched details for each listed build."""
    latest_df = history.latest_records(read_details(spark, data_dir), "fetch_id")
    return listings.get_listed_details(
        listed_builds(spark, data_dir), latest_df
    ).selectExpr(*_FETCH_FIELDS)


LISTED_DETAILS_SQL = f"""
WITH {sql.COLLECTION}
SELECT * EXCLUDE (actions) FROM build_details SEMI JOIN listed USING (job, number)
QUALIFY row_number() OVER (PARTITION BY job, number ORDER BY fetch_id DESC) = 1
"""


def finished_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that report a finished build."""
    return records.filter_finished_builds(read_details(spark, data_dir)).selectExpr(
        *_FETCH_FIELDS
    )


FINISHED_BUILDS_SQL = "SELECT * EXCLUDE (actions) FROM build_details WHERE result IS NOT NULL AND duration_ms <> 0"


def build_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the project, branch, change ID and queue from each fetch."""
    return records.extract_build_params(read_details(spark, data_dir)).selectExpr(
        *_FETCH, *records.GATE_PARAMETERS
    )


BUILD_PARAMS_SQL = f"WITH {sql.fetch_ctes()} SELECT fetch_id, job, number, project, branch, change_id, queue FROM fetches"


def queued_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches of queue-triggered builds."""
    return records.filter_queued_builds(build_params(spark, data_dir))


QUEUED_BUILDS_SQL = f"{BUILD_PARAMS_SQL} WHERE queue <> ''"


def change_urls(
    spark: SparkSession,
    data_dir: str,
    url_prefix: str = records.GATED_BUILDS.url_prefix,
) -> DataFrame:
    """Return the code review URL for each fetch's change."""
    return records.with_change_url(
        build_params(spark, data_dir), url_prefix
    ).selectExpr(*_FETCH, "change_id", "change_url")


CHANGE_URLS_SQL = f"WITH {sql.fetch_ctes()} SELECT fetch_id, job, number, change_id, change_url FROM fetches"


def build_times(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Derive the start time, end time and duration from each fetch of a finished build."""
    times_df = records.with_build_times(
        records.filter_timed_builds(read_details(spark, data_dir)), time_zone
    )
    return times_df.selectExpr(*_FETCH, "start_time", "end_time", "duration_sec")


BUILD_TIMES_SQL = f"""
WITH {sql.fetch_ctes()} SELECT fetch_id, job, number, start_time, end_time, duration_sec FROM fetches WHERE timed
"""


def build_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a record for every finished, queue-triggered build, whether or not it is listed or stored."""
    return records.get_fetched_records(read_details(spark, data_dir))


BUILD_RECORDS_SQL = f"WITH {sql.fetch_ctes()} SELECT * FROM records"


def history_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all fetched builds not yet in the history, listed or not, and return the appended records."""
    path = f"{output_dir or unique_temp_path(spark, 'append')}/history"
    store = open_combined_history(spark, data_dir, path)
    details_df = read_details(spark, data_dir)
    return append_new_records(store, records.build_records(details_df), details_df)


HISTORY_APPEND_SQL = f"{BUILD_RECORDS_SQL} ANTI JOIN build_history USING (job, number)"


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history table and history files without writing the result. Table records take precedence."""
    return history.merge_history(
        read_earlier_history(spark, data_dir), history_scan(spark, data_dir)
    )


HISTORY_MERGE_SQL = f"""
WITH {sql.BUILDS}, {sql.LINES}
SELECT {sql.RECORD_COLUMNS} FROM builds
UNION ALL SELECT {sql.RECORD_COLUMNS} FROM filed ANTI JOIN builds USING (job, number)
"""


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each job's stored builds and the builds that ingestion would add, as a dry run."""
    stored_df = read_earlier_history(spark, data_dir)
    listed_df = listings.get_listed_records(
        read_listings(spark, data_dir), read_details(spark, data_dir), stored_df
    )
    return history.count_ingested_builds(
        stored_df, history.find_new_builds(listed_df, stored_df)
    )


INGEST_COUNTS_SQL = f"""
WITH {sql.BUILDS}, {sql.COLLECTION}
SELECT job, count(*) FILTER (NOT is_new) AS stored, count(*) FILTER (is_new) AS added
FROM (SELECT job, false AS is_new FROM builds UNION ALL SELECT job, true FROM collected) GROUP BY job
"""
