"""Windowed streaming counts with bounded state."""

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.builds import KNOWN_RESULT
from buildtally.functions.clock import from_seconds, to_seconds
from buildtally.operators.frames import with_columns, summarize
from buildtally.operators.stats import COUNT_OUTCOMES
from buildtally.schemas import JOB_STATS, select_fields
from buildtally.sinks.keyed_table import KeyedTable
from buildtally.streaming.copies import deduplicate_within_batches
from buildtally.streaming.live_job import LiveJob

DEFAULT_LATENESS_HOURS = 72


class LiveHourlyCounts(LiveJob):
    """Count hourly outcomes per job from a `build_history` stream, ignoring duplicate rows.

    The watermark trails the latest start time by `lateness_hours`. Rows at or before the watermark may be
    dropped, which allows older state to be evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lateness_hours: int = DEFAULT_LATENESS_HOURS,
    ):
        super().__init__(spark, path)
        self._lateness_hours = lateness_hours
        keys = ["job", "bucket"]
        self.table = KeyedTable(
            spark,
            f"{path}/counts",
            select_fields(JOB_STATS, *keys, *COUNT_OUTCOMES),
            keys,
        )

    def transform(self, records: DataFrame) -> DataFrame:
        df = deduplicate_within_batches(
            records.filter(KNOWN_RESULT).selectExpr(
                "job", "number", "result", "start_time"
            )
        )
        # Watermarks require a timezone-aware timestamp, so interpret the wall-clock time as UTC.
        df = with_columns(df, started=f"timestamp_seconds({to_seconds('start_time')})")
        deduplicated_df = df.withWatermark(
            "started", f"{self._lateness_hours:d} hours"
        ).dropDuplicates()
        counts_df = summarize(
            deduplicated_df, ["job", "window(started, '1 hour')"], **COUNT_OUTCOMES
        )
        return with_columns(
            counts_df, bucket=from_seconds("unix_seconds(window.start)")
        )

    def apply(self, rows: DataFrame, epoch: int) -> None:
        self.table.upsert(rows)

    def read(self) -> DataFrame:
        return self.table.read()
