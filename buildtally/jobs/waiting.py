"""Stage records that a collector has built but not stored, usually because their builds are not in a listing yet.

Later runs need only these pending records and newly arrived responses, regardless of how many were already read.
The table is valid for one rule set and history version. It is rebuilt if either changes, or if an old response does.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from buildtally.jobs.decode import IncrementalBatch
from buildtally.operators.history import one_per_build
from buildtally.operators.number_ranges import filter_unstored
from buildtally.operators.records import (
    RecordRules,
    build_records,
    get_storable_fetches,
)
from buildtally.schemas import BUILD_RECORD
from buildtally.sinks.batches import BatchFolder
from buildtally.sinks.set_aside import Quarantine
from buildtally.workspace import run_concurrently

PENDING_TABLE = "waiting"
# Fetches can arrive late, so each record keeps the id of its source fetch.
_PENDING_RECORD_SCHEMA = {**BUILD_RECORD, "fetch_id": "bigint"}


def get_pending_records(
    spark: SparkSession,
    path: str,
    read_since: Callable[[list | None], IncrementalBatch],
    rules: RecordRules,
    index: DataFrame,
    version: str | None,
) -> DataFrame:
    """Return a record for every fetched build missing from `index`. May include builds stored by the last run.

    `version` must change whenever a build may have been removed from the history. If it is None, or the rules fill
    in fields from other builds' responses, all responses are read and no records are staged. Rows with invalid times
    are quarantined under `path`.
    """
    folder = BatchFolder(spark, f"{path}/{PENDING_TABLE}")
    quarantine = Quarantine(spark, path)
    if version is None or rules.carry_project:
        details = read_since(None).details
        quarantine.add_impossible_times(details)
        return build_records(details, rules)
    with folder.exclusive():
        cache_key = [version, repr(rules)]
        last_checkpoint = (
            folder.note("answers") if folder.note("basis") == cache_key else None
        )
        incoming = read_since(last_checkpoint)
        if incoming.mark != last_checkpoint:
            fetches = get_storable_fetches(incoming.details, rules).selectExpr(
                *_PENDING_RECORD_SCHEMA
            )
            if incoming.only_new:
                fetches = fetches.union(folder.read("records", _PENDING_RECORD_SCHEMA))
            records = filter_unstored(one_per_build(fetches, "fetch_id"), index)
            with folder.batch() as batch:
                run_concurrently(
                    spark,
                    lambda: records.write.parquet(batch.replace("records")),
                    lambda: quarantine.add_impossible_times(incoming.details),
                )
                batch.notes.update(basis=cache_key, answers=incoming.mark)
        return folder.read("records", BUILD_RECORD)
