"""Incrementally decode and store raw server responses, so that later runs parse only newly arrived data.

The listing and detail tables are partitioned by `status`: 'ok' holds decoded fields, while 'http_error' and
'malformed' hold raw bodies. Later runs read only new files. A change to a processed file triggers a full rebuild.
"""

from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from buildtally.operators.frames import top_n_per_group
from buildtally.operators.listed_numbers import LISTED_NUMBERS, build_listing_index
from buildtally.sinks.batches import MOST_BATCHES, BatchFolder
from buildtally.sources.answers import (
    decode_details,
    decode_listings,
    get_valid_details,
    get_valid_listings,
)
from buildtally.sources.arrivals import detect_file_changes, filter_unseen_rows
from buildtally.sources.tables import has_table, read_table

_LISTINGS = "job_listings"
_RESPONSES = "detail_responses"
_DETAILS = "build_details"


class IncrementalBatch(NamedTuple):
    """Valid build details, with the checkpoint (`mark`) that the next read resumes from.

    `only_new` is true if the caller's checkpoint was still valid. Otherwise `details` contains all rows.
    """

    details: DataFrame
    only_new: bool
    mark: list[int]


def store_listings(
    spark: SparkSession, input_dir: str, output_dir: str, job: str | None = None
) -> DataFrame:
    """Decode and deduplicate listings into the `listings` table and return it. A single `job` gets its own folder."""
    return _decode_and_store(
        _folder(spark, output_dir, job),
        "listings",
        input_dir,
        _LISTINGS,
        decode_listings,
        job,
    )


def store_details(
    spark: SparkSession, input_dir: str, output_dir: str, job: str | None = None
) -> DataFrame:
    """Like `store_listings`, but store build detail responses in the `details` table."""
    return _decode_and_store(
        _folder(spark, output_dir, job),
        "details",
        input_dir,
        _RESPONSES,
        decode_details,
        job,
    )


def kept_details(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Return the `build_details` table if it exists, otherwise the valid responses from `store_details`."""
    return landed_details(spark, input_dir, output_dir, None).details


def landed_details(
    spark: SparkSession, input_dir: str, output_dir: str, mark: list | None
) -> IncrementalBatch:
    """Return the `kept_details` rows that arrived after the checkpoint `mark`."""
    if not has_table(spark, input_dir, _DETAILS):
        return landed_responses(spark, input_dir, output_dir, mark)
    changes = detect_file_changes(spark, input_dir, {_DETAILS: mark})[_DETAILS]
    return IncrementalBatch(
        read_table(spark, input_dir, _DETAILS, files=changes.condition),
        bool(changes.before),
        list(changes.now),
    )


def landed_responses(
    spark: SparkSession, input_dir: str, output_dir: str, mark: list | None
) -> IncrementalBatch:
    """Return the valid responses added by `store_details` since `mark`, the list of batches already read."""
    schema = dict(store_details(spark, input_dir, output_dir).dtypes)
    folder = BatchFolder(spark, output_dir)
    batches = folder.batches("details")
    is_incremental = bool(mark) and batches[: len(mark)] == mark
    unread_batches = batches[len(mark) :] if is_incremental else batches
    return IncrementalBatch(
        get_valid_details(folder.read("details", schema, unread_batches)),
        is_incremental,
        batches,
    )


def store_listed_numbers(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Store only the index of all listings (see `build_listing_index`) in the `numbers` table and return it."""
    folder = BatchFolder(spark, output_dir)
    with folder.exclusive():
        changes = detect_file_changes(
            spark, input_dir, {_LISTINGS: folder.note(_LISTINGS)}
        )[_LISTINGS]
        if changes.before != changes.now:
            new_listings = get_valid_listings(
                read_table(spark, input_dir, _LISTINGS, files=changes.condition)
            )
            existing_index = (
                folder.read("numbers", LISTED_NUMBERS) if changes.before else None
            )
            with folder.batch() as batch:
                build_listing_index(new_listings, existing_index).write.parquet(
                    batch.replace("numbers")
                )
                batch.notes[_LISTINGS] = changes.now
        return folder.read("numbers", LISTED_NUMBERS)


def _folder(spark: SparkSession, path: str, job: str | None) -> BatchFolder:
    """Open the output folder. Per-job folders are named by hash because job names may contain any character."""
    return BatchFolder(
        spark, path if job is None else f"{path}/{sha256(job.encode()).hexdigest()}"
    )


def _decode_and_store(
    folder: BatchFolder,
    table: str,
    input_dir: str,
    source: str,
    decode: Callable[[DataFrame], DataFrame],
    job: str | None,
) -> DataFrame:
    with folder.exclusive():
        changes = detect_file_changes(
            folder.spark, input_dir, {source: folder.note(source)}
        )[source]
        responses = read_table(folder.spark, input_dir, source, job, changes.condition)
        id_column = responses.columns[0]
        schema = dict(decode(responses.limit(0)).dtypes)
        if changes.before != changes.now:
            existing = folder.read(table, schema)
            if changes.before:
                responses = filter_unseen_rows(
                    responses,
                    existing,
                    existing.selectExpr(f"max({id_column})").first()[0],
                )
            decoded = top_n_per_group(decode(responses), [id_column], "fetched_at")
            with folder.batch() as batch:
                if not changes.before:
                    path = batch.replace(table)
                elif len(folder.batches(table)) < MOST_BATCHES:
                    path = batch.extend(table)
                else:
                    decoded, path = decoded.unionByName(existing), batch.replace(table)
                decoded.write.parquet(path, partitionBy="status")
                batch.notes[source] = changes.now
        return folder.read(table, schema)
