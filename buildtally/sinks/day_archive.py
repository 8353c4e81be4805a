"""A compacted build history, partitioned by day so that a report reads only the partitions in its range."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.builds import KNOWN_RESULT, BITMAP_BIT_MASK, BITMAP_WORD_INDEX
from buildtally.functions.clock import to_date
from buildtally.functions.literals import timestamp_literal
from buildtally.operators.frames import with_columns, summarize
from buildtally.operators.history import BUILD_KEY_COLUMNS, compact_records
from buildtally.operators.joins import bitmap_filter, split_by_bitmap
from buildtally.operators.recent import REPORTED, RangeView, create_placeholder_builds
from buildtally.schemas import BUILD_RECORD
from buildtally.sinks.batches import Batch, BatchFolder, Manifest
from buildtally.sinks.layout import filter_by_job, write_by_day
from buildtally.workspace import run_concurrently

_TABLES = {
    "records": {
        **BUILD_RECORD,
        "line_id": "bigint",
        "versions": "bigint",
        "conflicting": "boolean",
        "day": "date",
    },
    "series": {"job": "string", "agent": "string", "first_start": "timestamp_ntz"},
    "numbers": {
        "job": "string",
        "word": "bigint",
        "bits": "bigint",
        "first_day": "date",
    },
}
# Metadata key for the mapping from each rewritten day partition to the batch that holds its current version.
_RESTATED = "restated"


class DayArchive:
    """A day-partitioned build archive with two small index tables.

    `records` is deduplicated by build, so a record in range is never superseded by one in another partition.
    `series` holds the first start time per job and agent, which is all a report needs from older partitions.
    `numbers` is a bitmap index of archived builds: one row per 64 consecutive builds of a job, with their earliest day.
    A writer may store a high-water mark (`mark`, any JSON value) to track how much of its source is archived.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = BatchFolder(spark, path)

    def exists(self) -> bool:
        """Return whether an archive has been committed at this path."""
        return bool(self.folder.batches("series"))

    def write(self, history_df: DataFrame, mark: object = None) -> None:
        """Atomically replace the archive with the latest record for each build."""
        with self.folder.batch() as batch:
            write_by_day(compact_records(history_df), batch.replace("records"))
            batch.notes |= {_RESTATED: {}, "mark": mark}
            self._summarize(batch, date.min, Manifest(0, {}, {}))

    def add(self, updates_df: DataFrame, mark: object = None) -> None:
        """Atomically upsert records, rewriting only the old and new day partitions of the affected builds."""
        with self.folder.batch() as batch:
            before = self.folder.marker()
            batch.notes["mark"] = mark
            if not (affected_days := self._touched_days(before, updates_df)):
                return
            day_literals = ", ".join(f"DATE '{day}'" for day in affected_days)
            matched_df, unmatched_df = split_by_bitmap(
                self._records(before).filter(f"day IN ({day_literals})").drop("day"),
                updates_df,
                BUILD_KEY_COLUMNS,
            )
            write_by_day(
                compact_records(updates_df, matched_df).unionByName(unmatched_df),
                batch.extend("records"),
            )

            batch_by_day = batch.notes.get(_RESTATED, {}) | {
                day.isoformat(): batch.number for day in affected_days
            }
            batch.tables["records"] = sorted(
                {batch.tables["records"][0], *batch_by_day.values()}
            )
            batch.notes[_RESTATED] = batch_by_day
            self._summarize(batch, affected_days[0], before)

    def builds(
        self,
        job: str | None = None,
        first_day: date = date.min,
        last_day: date = date.max,
    ) -> DataFrame:
        """Read builds with their `day` column. The optional job and date filters are pushed down to the scan."""
        return filter_by_job(
            self._records(self.folder.marker(), first_day), job
        ).filter(f"day <= DATE '{last_day}'")

    def range_view(
        self, since: datetime, series: list[str], job: str | None = None
    ) -> RangeView:
        """Return the input for a report starting at `since`, pruning older partitions and without shuffling builds."""
        manifest = self.folder.marker()
        records_df = filter_by_job(self._records(manifest, since.date()), job)
        series_df = filter_by_job(self._read(manifest, "series"), job)
        recent_df = records_df.filter(
            f"start_time >= {timestamp_literal(since)} AND {KNOWN_RESULT}"
        )
        builds_df = recent_df.selectExpr(*series, *REPORTED).union(
            create_placeholder_builds(series_df, series, "first_start", since)
        )
        return RangeView(builds_df, series_df.selectExpr("job").distinct())

    def _read(
        self, state: Manifest | Batch, table: str, **extra_fields: str
    ) -> DataFrame:
        return self.folder.read(
            table, _TABLES[table] | extra_fields, state.tables.get(table, [])
        )

    def _records(
        self, state: Manifest | Batch, first_day: date = date.min
    ) -> DataFrame:
        """Read each day from its latest batch. `day` and `batch` are partition columns, so other files are pruned."""
        records_df = self._read(state, "records", batch="bigint").filter(
            f"day >= DATE '{first_day}'"
        )
        if batch_by_day := state.notes.get(_RESTATED):
            map_entries = ", ".join(
                f"DATE '{day}', {batch_id:d}L" for day, batch_id in batch_by_day.items()
            )
            records_df = records_df.filter(
                f"batch = coalesce(try_element_at(map({map_entries}), day), batch)"
            )
        return records_df.drop("batch")

    def _touched_days(self, before: Manifest, updates_df: DataFrame) -> list[date]:
        """Return the sorted days that contain incoming records or archived versions of the same builds."""
        keys_df = updates_df.selectExpr("job", "number", f"{BITMAP_WORD_INDEX} AS word")
        existing_keys_df = keys_df.join(
            self._read(before, "numbers"), ["job", "word"]
        ).filter(f"(bits & {BITMAP_BIT_MASK}) <> 0")
        days_df = updates_df.selectExpr(f"{to_date('start_time')} AS day")
        if earliest_day := existing_keys_df.selectExpr("min(first_day)").first()[0]:
            days_df = days_df.union(
                bitmap_filter(
                    self._records(before, earliest_day),
                    existing_keys_df,
                    BUILD_KEY_COLUMNS,
                ).select("day")
            )
        # Safe to collect: at most one row per calendar day.
        return sorted(day for (day,) in days_df.distinct().collect())

    def _summarize(self, batch: Batch, first_day: date, before: Manifest) -> None:
        """Write the index tables, scanning records from `first_day` on and reusing `before` for older days."""
        records_df = self._records(batch, first_day)
        retained_start_expr = (
            f"IF({to_date('first_start')} < DATE '{first_day}', first_start, NULL)"
        )
        start_times_df = with_columns(
            self._read(before, "series"), first_start=retained_start_expr
        ).union(
            records_df.selectExpr(
                "job", "agent", f"IF({KNOWN_RESULT}, start_time, NULL)"
            )
        )
        bitmap_words_df = self._read(before, "numbers").union(
            records_df.selectExpr("job", BITMAP_WORD_INDEX, BITMAP_BIT_MASK, "day")
        )
        series_df = summarize(
            start_times_df, ["job", "agent"], first_start="min(first_start)"
        ).sortWithinPartitions("job")
        bitmap_index_df = summarize(
            bitmap_words_df,
            ["job", "word"],
            bits="bit_or(bits)",
            first_day="min(first_day)",
        )
        run_concurrently(
            self.folder.spark,
            lambda: series_df.write.parquet(batch.replace("series")),
            lambda: bitmap_index_df.write.parquet(batch.replace("numbers")),
        )
