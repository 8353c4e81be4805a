"""Ingest new builds into the build history.

Stored builds are never updated. Skipped builds are not tracked, so every later run retries them.
Fetches with out-of-range timestamps go to the history directory's `Quarantine`. That directory also caches
decoded listings and responses, so each run parses only new input, and stores records that are pending a listing,
so earlier responses are not read again.
"""

import logging
import uuid
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from buildtally.jobs.decode import (
    kept_details,
    landed_details,
    landed_responses,
    store_listed_numbers,
    store_listings,
)
from buildtally.jobs.file_index import update_file_index
from buildtally.jobs.waiting import get_pending_records
from buildtally.operators.frames import (
    ROWS_THROUGH_CURRENT,
    with_columns,
    over,
    summarize,
)
from buildtally.operators.joins import salted_join
from buildtally.operators.listed_numbers import filter_listed
from buildtally.operators.listings import get_records_with_run_day
from buildtally.operators.number_ranges import NUMBER_COUNT_EXPR, filter_unstored
from buildtally.operators.records import GATED_BUILDS, RecordRules
from buildtally.sinks.folders import Folder
from buildtally.sinks.history_files import HistoryFiles
from buildtally.sinks.history_table import RECORDS, HistoryTable
from buildtally.sinks.layout import cluster_by_job, choose_shard_count, write_by_job
from buildtally.sinks.set_aside import Quarantine
from buildtally.sources.answers import USABLE
from buildtally.sources.history_lines import decode_lines, get_valid_records
from buildtally.workspace import checkpoint, run_concurrently

log = logging.getLogger(__name__)

AUDIT = "audit"
LISTED = "decoded/listed"
LISTINGS = "decoded/listings"
ANSWERS = "decoded/answers"
_AUDIT_SCHEMA = {
    "job": "string",
    "run_day": "date",
    "added": "bigint",
    "stored": "bigint",
}


class FileCollectionResult(NamedTuple):
    """The records that a run appended to the history files, and the jobs that it skipped."""

    added: DataFrame
    damaged_jobs: DataFrame


def collect(
    history: HistoryTable, input_dir: str, rules: RecordRules = GATED_BUILDS
) -> DataFrame:
    """Append and return the listed, finished builds in `input_dir` that are not yet in the history."""
    spark = history.folder.spark
    path = history.folder.path
    read_details = partial(landed_details, spark, input_dir, f"{path}/{ANSWERS}")
    with history.folder.exclusive():
        records, listing_index = run_concurrently(
            spark,
            lambda: get_pending_records(
                spark, path, read_details, rules, history.index(), history.version
            ),
            lambda: store_listed_numbers(spark, input_dir, f"{path}/{LISTED}"),
        )
        return history.append(filter_listed(records, listing_index, history.index()))


def append_new_records(
    history: HistoryTable, records: DataFrame, details: DataFrame
) -> DataFrame:
    """Append and return the records that are not yet in the history.

    `details` contains the fetches the records were built from. Those with out-of-range timestamps are quarantined.
    """
    spark = history.folder.spark
    added, _ = run_concurrently(
        spark,
        lambda: history.append(records),
        lambda: Quarantine(spark, history.folder.path).add_impossible_times(details),
    )
    return added


def collect_into_files(
    files: HistoryFiles, input_dir: str, rules: RecordRules = GATED_BUILDS
) -> FileCollectionResult:
    """Like `collect`, but read raw responses and write JSON Lines that extend the history files in `input_dir`.

    Jobs with an invalid line are skipped because their stored builds cannot be determined. For other jobs,
    stored builds are looked up in the file index.
    """
    spark = files.folder.spark
    path = files.folder.path
    read_responses = partial(landed_responses, spark, input_dir, f"{path}/{ANSWERS}")
    with files.folder.exclusive():
        (stored_index, corrupt_jobs, version), listing_index = run_concurrently(
            spark,
            lambda: update_file_index(files, input_dir),
            lambda: store_listed_numbers(spark, input_dir, f"{path}/{LISTED}"),
        )
        records = get_pending_records(
            spark, path, read_responses, rules, stored_index, version
        )
        valid_listing_index = salted_join(
            listing_index, corrupt_jobs, ["job"], "word", "left_anti"
        )
        added = checkpoint(
            filter_unstored(
                filter_listed(records, valid_listing_index, stored_index), stored_index
            )
        )
        if not added.isEmpty():
            added = get_valid_records(decode_lines(files.append(added))).drop("line_id")
            update_file_index(files, input_dir)
    return FileCollectionResult(added, corrupt_jobs)


def backfill_daily(
    history: HistoryTable,
    input_dir: str,
    until: date = date.max,
    rules: RecordRules = GATED_BUILDS,
) -> DataFrame:
    """Backfill each unprocessed day through `until`, oldest first, and return the audit table.

    Each daily run uses the data received by the end of that day and commits its records and audit rows in one
    batch. All days are staged in a single pass over the input. If interrupted, completed days remain
    committed and the next call resumes with the remaining days.
    """
    folder = history.folder
    with folder.exclusive():
        stored_index, listings, details = run_concurrently(
            folder.spark,
            history.index,
            partial(
                store_listings, folder.spark, input_dir, f"{folder.path}/{LISTINGS}"
            ),
            partial(kept_details, folder.spark, input_dir, f"{folder.path}/{ANSWERS}"),
        )
        Quarantine(folder.spark, folder.path).add_impossible_times(details)
        new_records = filter_unstored(
            get_records_with_run_day(listings.filter(USABLE), details, rules),
            stored_index,
        )
        if last_run_day := folder.note("last_run"):
            new_records = with_columns(
                new_records, run_day=f"greatest(run_day, DATE '{last_run_day}')"
            )
        new_records = checkpoint(
            cluster_by_job(new_records.filter(f"run_day <= DATE '{until}'"))
        )
        # Safe to collect to the driver: one row per calendar day.
        builds_per_day = dict(
            summarize(new_records, ["run_day"], builds="count(*)").collect()
        )
        if builds_per_day:
            staging_folder = _stage_days(
                history, new_records, choose_shard_count(max(builds_per_day.values()))
            )
            for day in sorted(builds_per_day):
                with folder.batch() as batch:
                    staging_folder.move(
                        f"{RECORDS}/day={day}", history.place_for_new(batch)
                    )
                    staging_folder.move(f"{AUDIT}/day={day}", batch.extend(AUDIT))
                    batch.notes["last_run"] = day.isoformat()
                log.info("the run of %s stored %d builds", day, builds_per_day[day])
            history.keep_index()
    return daily_audit(history)


def daily_audit(history: HistoryTable) -> DataFrame:
    """Return the number of builds `added` and the cumulative total `stored` for each job and run day."""
    audit = history.folder.read(AUDIT, _AUDIT_SCHEMA)
    return summarize(
        audit, ["job", "run_day"], added="sum(added)", stored="max(stored)"
    )


def _stage_days(
    history: HistoryTable, new_records: DataFrame, num_shards: int
) -> Folder:
    spark = history.folder.spark
    staging_dir = f"{history.folder.path}/_staging/{uuid.uuid4().hex}"
    records = new_records.selectExpr(
        "* EXCEPT (run_day)", "'collected' AS origin", "run_day AS day"
    )
    existing_counts = summarize(
        history.index(), ["job"], earlier=f"sum({NUMBER_COUNT_EXPR})"
    )
    daily_counts = summarize(new_records, ["job", "run_day"], added="count(*)").join(
        existing_counts, "job", "left"
    )
    running_total_expr = f"coalesce(earlier, 0) + sum(added) {over(['job'], 'run_day', ROWS_THROUGH_CURRENT)} AS stored"
    audit = daily_counts.selectExpr(
        "job", "run_day", "added", running_total_expr, "run_day AS day"
    ).hint("rebalance", "day")
    run_concurrently(
        spark,
        lambda: write_by_job(
            records,
            f"{staging_dir}/{RECORDS}",
            ["number"],
            num_shards,
            clustered=True,
            under="day",
        ),
        lambda: audit.write.parquet(f"{staging_dir}/{AUDIT}", partitionBy="day"),
    )
    return Folder(spark, staging_dir)
