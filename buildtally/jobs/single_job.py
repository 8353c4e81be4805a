"""End-to-end pipeline for a single job whose history is stored as JSON Lines."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from buildtally.errors import BuildtallyError
from buildtally.functions.builds import UNKNOWN_RESULT
from buildtally.functions.literals import timestamp_literal, text
from buildtally.jobs.collect import ANSWERS, LISTINGS
from buildtally.jobs.decode import store_details, store_listings
from buildtally.jobs.publish import publish_histogram, build_report_histogram
from buildtally.operators.history import (
    BUILD_KEY_COLUMNS,
    merge_history,
    join_builds,
    latest_records,
    find_new_builds,
)
from buildtally.operators.joins import bitmap_filter
from buildtally.operators.listings import get_listed_records
from buildtally.operators.records import (
    GATED_BUILDS,
    RecordRules,
    get_storable_fetches,
    get_rejected_fetches,
)
from buildtally.operators.timeseries import DEFAULT_RANGE_HOURS, ReportRange
from buildtally.schemas import BUILD_KEY
from buildtally.sinks.history_files import HistoryFiles
from buildtally.sinks.keyed_table import KeyedTable
from buildtally.sinks.report_store import ReportStore
from buildtally.sinks.set_aside import Quarantine
from buildtally.sources.answers import USABLE, decode_details, get_valid_details
from buildtally.sources.history_lines import (
    decode_lines,
    encode_lines,
    invalid_lines,
    get_valid_records,
)
from buildtally.sources.tables import (
    HISTORY_FILES,
    has_table,
    read_history_lines,
    read_optional_table,
)
from buildtally.workspace import checkpoint, run_concurrently

log = logging.getLogger(__name__)

REPORTED = "reported"
_RUN_SCHEMA = {"job": "string", "as_of": "timestamp_ntz", "status": "string"}


class _JobInputs(NamedTuple):
    """A job's valid listings and details, existing records from the history table and file, and invalid file lines."""

    listings: DataFrame
    details: DataFrame
    base: DataFrame
    files: DataFrame
    invalid: DataFrame


def run_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    job: str,
    as_of: datetime | None = None,
    range_hours: int | None = None,
    rules: RecordRules = GATED_BUILDS,
) -> str:
    """Collect a job's new builds, append them to its JSON Lines history, and rebuild its report from those files.

    The report covers `range_hours` (default: two weeks) before `as_of` (default: `rules.now()`).
    Returns 'reported', or the reason the report was not updated: 'damaged', 'no_listing' or 'unknown_result'. The
    status is also upserted into the `last_runs` table. Other jobs' input is filtered out at scan time, and their
    histories and reports are unchanged. Later runs parse only newly arrived listings and responses.
    """
    if not job:
        raise BuildtallyError("the name of a job is needed")
    period = ReportRange(
        as_of or rules.now(),
        DEFAULT_RANGE_HOURS if range_hours is None else range_hours,
    )
    history_files = HistoryFiles(spark, f"{output_dir}/{HISTORY_FILES}")
    report_store = ReportStore(spark, f"{output_dir}/reports")
    job_df = spark.sql(f"SELECT {text(job)} AS job")

    def collect_and_report() -> str:
        inputs, stored_lines = run_concurrently(
            spark,
            lambda: _load_job_inputs(
                spark, input_dir, history_files.folder.path, rules, job
            ),
            lambda: checkpoint(decode_lines(history_files.lines(job))),
        )
        if not inputs.invalid.union(invalid_lines(stored_lines)).isEmpty():
            return "damaged"
        if inputs.listings.isEmpty():
            return "no_listing"
        records_to_write = checkpoint(
            _get_records_to_write(inputs, get_valid_records(stored_lines), rules)
        )
        if not records_to_write.isEmpty():
            stored_lines = stored_lines.union(
                decode_lines(history_files.append(records_to_write))
            )
        builds = checkpoint(latest_records(get_valid_records(stored_lines)))
        if not builds.filter(UNKNOWN_RESULT).isEmpty():
            return "unknown_result"
        publish_histogram(
            report_store, build_report_histogram(builds, period), period, job_df
        )
        return REPORTED

    with history_files.folder.exclusive():
        status = collect_and_report()
        status_df = job_df.selectExpr(
            "job",
            f"{timestamp_literal(period.as_of)} AS as_of",
            f"{text(status)} AS status",
        )
        open_last_runs(spark, output_dir).upsert(status_df)
    if status != REPORTED:
        log.warning("the job %r keeps its old report: %s", job, status)
    return status


def open_last_runs(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table that records the time and status of each job's latest `run_job` call."""
    return KeyedTable(spark, f"{output_dir}/last_runs", _RUN_SCHEMA, ["job"])


def _load_job_inputs(
    spark: SparkSession, input_dir: str, path: str, rules: RecordRules, job: str
) -> _JobInputs:
    """Load a job's inputs, store the decoded data under `path`, and quarantine invalid rows.

    A raw response is used only if its build has no storable row in `build_details`.
    """
    quarantine = Quarantine(spark, path)
    listings, responses, lines = run_concurrently(
        spark,
        lambda: store_listings(spark, input_dir, f"{path}/{LISTINGS}", job),
        lambda: _load_raw_responses(spark, input_dir, f"{path}/{ANSWERS}", job),
        lambda: checkpoint(decode_lines(read_history_lines(spark, input_dir, job))),
    )
    table_details = read_optional_table(spark, input_dir, "build_details", job)
    response_details = get_valid_details(responses)
    fallback_details, *_ = run_concurrently(
        spark,
        lambda: checkpoint(
            find_new_builds(
                response_details,
                get_storable_fetches(
                    bitmap_filter(table_details, response_details, BUILD_KEY_COLUMNS),
                    rules,
                ),
            )
        ),
        lambda: quarantine.add("lines", invalid_lines(lines), "'not_a_record'"),
        lambda: quarantine.add("listings", listings.filter(f"NOT {USABLE}"), "status"),
        lambda: quarantine.add("answers", responses.filter(f"NOT {USABLE}"), "status"),
        lambda: quarantine.add(
            "fetches",
            get_rejected_fetches(table_details.union(response_details), rules),
        ),
    )
    return _JobInputs(
        listings.filter(USABLE).drop("http_status", "status", "body"),
        table_details.unionByName(fallback_details),
        read_optional_table(spark, input_dir, "build_history", job),
        get_valid_records(lines),
        invalid_lines(lines),
    )


def _load_raw_responses(
    spark: SparkSession, input_dir: str, path: str, job: str
) -> DataFrame:
    if has_table(spark, input_dir, "detail_responses"):
        return store_details(spark, input_dir, path, job)
    return decode_details(
        read_optional_table(spark, input_dir, "detail_responses", job)
    )


def _get_records_to_write(
    inputs: _JobInputs, stored_records: DataFrame, rules: RecordRules
) -> DataFrame:
    """Return input history records that are missing or different in `stored_records`, plus newly collected builds."""
    input_history = checkpoint(merge_history(inputs.base, inputs.files))
    changed_lines = encode_lines(input_history).subtract(
        encode_lines(latest_records(stored_records))
    )
    existing_keys = input_history.selectExpr(*BUILD_KEY).union(
        stored_records.selectExpr(*BUILD_KEY)
    )
    new_builds = find_new_builds(
        get_listed_records(inputs.listings, inputs.details, existing_keys, rules),
        existing_keys,
    )
    return join_builds(input_history, changed_lines, "left_semi").unionByName(
        new_builds
    )
