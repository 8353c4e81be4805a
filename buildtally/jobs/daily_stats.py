"""A daily statistics table, maintained incrementally from the build history."""

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.clock import DAY, bucket_start
from buildtally.operators.stats import (
    HAS_BUILDS,
    compute_bucket_stats,
    compute_affected_bucket_stats,
    find_affected_buckets,
)
from buildtally.schemas import METRICS
from buildtally.sinks.history_table import HistoryTable, ReadProgress
from buildtally.sinks.keyed_table import KeyedTable
from buildtally.workspace import checkpoint

_DAILY_STATS_SCHEMA = {
    "job": "string",
    "bucket": "timestamp_ntz",
    "action": "string",
    **METRICS,
}


class DailyStats:
    """Statistics per job and day with at least one build. Each write bookmarks its position in the history."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _DAILY_STATS_SCHEMA, ["job", "bucket"])

    def read(self) -> DataFrame:
        """Return the current statistics."""
        return self.table.read().filter(HAS_BUILDS).drop("action")

    def catch_up(self, history: HistoryTable) -> DataFrame:
        """Recompute and return the statistics for days with builds added or removed since the last call.

        This covers days of any age and includes new records in the history's base table. Any other change to the
        base table triggers a full recompute.
        """
        with self.table.folder.exclusive():
            return self._restate(
                history, history.progress(self.table.folder.note("bookmark"))
            ).filter(HAS_BUILDS)

    def _restate(self, history: HistoryTable, progress: ReadProgress) -> DataFrame:
        if progress.at_rest:
            return self.table.changes([])
        if progress.before is None:
            stats = compute_bucket_stats(
                history.builds_at(progress), ["job"]
            ).selectExpr("*", "'insert' AS action")
            return self.table.upsert(stats, whole=True, bookmark=progress.now)
        changes = history.changes(progress, ["result", "start_time", "duration_sec"])
        affected_buckets = checkpoint(find_affected_buckets(changes, ["job"]))
        builds = history.builds_at(
            progress,
            affected_buckets.drop("gained"),
            bucket=bucket_start("start_time", DAY),
        )
        return self.table.upsert(
            compute_affected_bucket_stats(builds, affected_buckets, ["job"]),
            bookmark=progress.now,
        )
