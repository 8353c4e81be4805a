"""Streaming ingestion of server responses."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.errors import BuildtallyError
from buildtally.functions.builds import FINISHED
from buildtally.jobs.collect import append_new_records
from buildtally.jobs.publish import (
    ReportHistogram,
    filter_histogram_by_jobs,
    publish_histogram,
)
from buildtally.jobs.tally import SERIES_KEYS, HourlyHistogram
from buildtally.operators.frames import summarize
from buildtally.operators.history import BUILD_KEY_COLUMNS
from buildtally.operators.listings import explode_listings
from buildtally.operators.records import (
    GATED_BUILDS,
    RecordRules,
    build_records,
    filter_finished_builds,
)
from buildtally.operators.stats import rebucket_histogram
from buildtally.operators.timeseries import DEFAULT_RANGE_HOURS, ReportRange
from buildtally.schemas import BUILD_KEY, INPUT_TABLES
from buildtally.session import ROCKSDB_STATE_SETTINGS
from buildtally.sinks.history_table import HistoryTable
from buildtally.sinks.keyed_table import KeyedTable
from buildtally.sinks.report_store import ReportStore
from buildtally.sources.answers import (
    USABLE,
    decode_details,
    get_valid_details,
    get_valid_listings,
)
from buildtally.streaming.copies import deduplicate_within_batches
from buildtally.streaming.live_job import LiveJob
from buildtally.workspace import checkpoint, run_concurrently

_REJECTED_ANSWER = {**INPUT_TABLES["detail_responses"], "status": "string"}
_BUILD_STATUS = {
    **BUILD_KEY,
    "state": "string",
    "result": "string",
    "duration_ms": "bigint",
    "fetches": "bigint",
    "first_seen_at": "timestamp_ntz",
    "last_seen_at": "timestamp_ntz",
}
_RELEASED_BUILD = {
    **BUILD_KEY,
    "listing_id": "bigint",
    "fetch_id": "bigint",
    "result": "string",
    "ready_at": "timestamp_ntz",
}


class LiveIngest(LiveJob):
    """Store each finished build from a `build_details` stream exactly once, however late it finishes.

    Deduplication uses the history table's index, so the stream is stateless and never reads existing records.
    `base` and `version` are passed to `HistoryTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: DataFrame | None = None,
        rules: RecordRules = GATED_BUILDS,
        version: str | None = None,
    ):
        super().__init__(spark, path)
        self.history = HistoryTable(spark, f"{path}/history", base, version=version)
        self._rules = _validate_streaming_rules(rules)

    def transform(self, details: DataFrame) -> DataFrame:
        return filter_finished_builds(details)

    def apply(self, rows: DataFrame, epoch: int) -> None:
        append_new_records(self.history, build_records(rows, self._rules), rows)

    def read(self) -> DataFrame:
        """Return the records appended so far."""
        return self.history.records().drop("origin")


class LiveRefresh(LiveJob):
    """Update the build history and its job reports from a `detail_responses` stream.

    `clock` returns the as-of time for reports and defaults to the collector's current wall-clock time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        clock: Callable[[], datetime] | None = None,
        range_hours: int = DEFAULT_RANGE_HOURS,
        rules: RecordRules = GATED_BUILDS,
    ):
        super().__init__(spark, path)
        self.history = HistoryTable(spark, f"{path}/history")
        self.reports = ReportStore(spark, f"{path}/reports")
        self.rejected = KeyedTable(
            spark, f"{path}/rejected", _REJECTED_ANSWER, ["response_id"]
        )
        self._clock = clock or rules.now
        self._range_hours = range_hours
        self._rules = _validate_streaming_rules(rules)

    def transform(self, responses: DataFrame) -> DataFrame:
        return decode_details(responses)

    def apply(self, rows: DataFrame, epoch: int) -> None:
        responses = checkpoint(rows)
        details = get_valid_details(responses)
        records = build_records(details, self._rules)
        # Use every job in the batch, not just those with new records: a replayed batch appends nothing, but
        # the previous attempt may have stopped before publishing its reports.
        affected_jobs = records.selectExpr("job").distinct()
        with self.history.folder.exclusive():
            run_concurrently(
                self.spark,
                lambda: append_new_records(self.history, records, details),
                lambda: self.rejected.upsert(
                    responses.filter(f"NOT {USABLE}")
                    .selectExpr(*_REJECTED_ANSWER)
                    .distinct()
                ),
            )
            period = ReportRange(self._clock(), self._range_hours)
            hourly_histogram = HourlyHistogram(
                self.spark, f"{self.path}/tally"
            ).catch_up(self.history, period.start)
            histogram = rebucket_histogram(
                filter_histogram_by_jobs(hourly_histogram, affected_jobs),
                SERIES_KEYS,
                period.width,
                period.cutoff,
            )
            publish_histogram(
                self.reports, ReportHistogram.of(histogram), period, affected_jobs
            )

    def read(self) -> DataFrame:
        """Return the job statistics from the current reports."""
        return self.reports.table("job_stats")


class LiveBuildStatus(LiveJob):
    """Track each build's state from an unordered `build_details` stream: running or finished, which is terminal."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, f"{path}/status", _BUILD_STATUS, list(BUILD_KEY))

    def transform(self, details: DataFrame) -> DataFrame:
        finished_fetch_id = f"IF({FINISHED}, fetch_id, NULL)"
        return summarize(
            deduplicate_within_batches(
                details.drop("actions", "built_on", "timestamp_ms")
            ).dropDuplicates(["fetch_id"]),
            BUILD_KEY_COLUMNS,
            state=f"IF(bool_or({FINISHED}), 'finished', 'running')",
            result=f"min_by(result, {finished_fetch_id})",
            duration_ms=f"min_by(duration_ms, {finished_fetch_id})",
            fetches="count(*)",
            first_seen_at="min(fetched_at)",
            last_seen_at="max(fetched_at)",
        )

    def apply(self, rows: DataFrame, epoch: int) -> None:
        self.table.upsert(rows)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveListedDetails(LiveJob):
    """Emit each finished build once it has appeared in both the `job_listings` and `build_details` streams.

    A stream-stream join would keep every poll of every build in state. Instead, the union of the streams is
    aggregated to one state row per build: its first listing and first finished fetch. Emitted rows are never
    updated, even if a lower ID arrives later.
    """

    settings = {
        **ROCKSDB_STATE_SETTINGS,
        # Share one memory budget across all state partitions on an executor, regardless of their number.
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        # Tracking the state row count would cost an extra lookup per write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{path}/released", _RELEASED_BUILD, list(BUILD_KEY)
        )

    def transform(self, job_listings: DataFrame, details: DataFrame) -> DataFrame:
        entries = explode_listings(get_valid_listings(job_listings))
        listed_df = entries.selectExpr(
            *BUILD_KEY, "struct(listing_id, fetched_at) AS listing"
        )
        finished_df = filter_finished_builds(details).selectExpr(
            *BUILD_KEY, "struct(fetch_id, fetched_at, result) AS detail"
        )
        events = listed_df.unionByName(finished_df, allowMissingColumns=True)
        builds = summarize(
            events, BUILD_KEY_COLUMNS, listing="min(listing)", detail="min(detail)"
        )
        return builds.filter("listing IS NOT NULL AND detail IS NOT NULL").selectExpr(
            *BUILD_KEY,
            "listing.listing_id",
            "detail.fetch_id",
            "detail.result",
            "greatest(listing.fetched_at, detail.fetched_at) AS ready_at",
        )

    def apply(self, rows: DataFrame, epoch: int) -> None:
        self.table.insert(rows)

    def read(self) -> DataFrame:
        return self.table.changes().selectExpr(*_RELEASED_BUILD)


def _validate_streaming_rules(rules: RecordRules) -> RecordRules:
    if rules.carry_project:
        raise BuildtallyError(
            "a stream cannot carry projects over: the result would depend on how answers are batched"
        )
    return rules
