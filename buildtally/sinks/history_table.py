"""Build history stored as a deduplicated Parquet table, with an index of stored build numbers."""

from copy import copy
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.literals import text
from buildtally.operators.frames import with_columns, summarize
from buildtally.operators.history import (
    BUILD_KEY_COLUMNS,
    latest_records,
    one_per_build,
)
from buildtally.operators.joins import bitmap_filter
from buildtally.operators.number_ranges import (
    NUMBER_RANGES,
    build_range_index,
    filter_unstored,
)
from buildtally.schemas import BUILD_KEY, BUILD_RECORD
from buildtally.sinks.batches import Batch, BatchFolder
from buildtally.sinks.layout import (
    SHARD,
    cluster_by_job,
    filter_by_job,
    choose_shard_count,
    write_by_job,
)
from buildtally.workspace import checkpoint, checkpoint_with_metrics, run_concurrently

RECORDS, INDEX = "records", "index"
STORED_RECORD = {**BUILD_RECORD, "origin": "string"}
# Metadata key for a version of the earlier layers and the batch after which no record duplicates its builds.
_CHECKED = "checked_against"


class HistoryCheckpoint(NamedTuple):
    """A history's high-water mark: its last `batch`, plus the max `line_id` and digest of each earlier layer."""

    batch: int
    earlier: list[list[int | None]]
    version: str | None

    @property
    def covers(self) -> str:
        """SQL predicate matching records at or before this checkpoint."""
        max_ids = enumerate([self.batch, *(max_id for max_id, _ in self.earlier)])
        return " OR ".join(
            f"(layer = {layer} AND line_id <= {max_id})"
            for layer, max_id in max_ids
            if max_id is not None
        )


class ReadProgress(NamedTuple):
    """A reader's previous checkpoint, if still valid, and the history's current checkpoint."""

    before: HistoryCheckpoint | None
    now: HistoryCheckpoint

    @property
    def at_rest(self) -> bool:
        """Whether the reader has seen every record."""
        return self.before is not None and self.before[:2] == self.now[:2]


class HistoryTable:
    """Build records stored under `path`. A missing directory is treated as an empty history.

    `base` is an earlier, read-only history with the `build_history` schema; `files` is another with lower precedence.
    Both count as stored and are read in place, so no data is copied. If a build appears in several of these
    *layers*, the first takes precedence. `version` is any string that changes whenever the earlier layers
    do; while it is unchanged, incremental reads skip those layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: DataFrame | None = None,
        files: DataFrame | None = None,
        version: str | None = None,
    ):
        self.folder = BatchFolder(spark, path)
        self._earlier = [history for history in (base, files) if history is not None]
        self.version = version if self._earlier else "none"
        self._pinned: list[int] | None = None
        self._indexed: tuple[HistoryCheckpoint, DataFrame] | None = None

    def records(
        self, job: str | None = None, batches: list[int] | None = None
    ) -> DataFrame:
        """Return the records under `path` with their `origin`, optionally filtered by job or batches."""
        return self._own(job, batches).drop("line_id")

    def builds(self, job: str | None = None) -> DataFrame:
        """Return one record per build across all layers, even if a build was written here before the base had it."""
        return self._current(self._layers(job))

    def keys(self) -> DataFrame:
        """Return the job and number of every stored record without a shuffle. Base builds may have duplicates."""
        return self._layers().selectExpr(*BUILD_KEY)

    def index(self) -> DataFrame:
        """Return the range index of all stored builds, adding only records newer than the persisted index."""
        with self.folder.exclusive():
            if not self._indexed or self._indexed[0].batch != self._last_batch():
                self._indexed = self._caught_up(self.folder.note(INDEX))
            return self._indexed[1]

    def as_it_is(self) -> "HistoryTable":
        """Return a read snapshot that excludes subsequent writes."""
        snapshot = copy(self)
        snapshot._pinned = self._batches()
        return snapshot

    def progress(self, bookmark: list | None) -> ReadProgress:
        """Return the progress since `bookmark`. Inserts, updates or deletes in the range it covers invalidate it."""
        previous = HistoryCheckpoint(*bookmark) if bookmark else None
        if previous and self.version and previous.version == self.version:
            return ReadProgress(previous, previous._replace(batch=self._last_batch()))
        digest_exprs = (
            _digest_expr("true"),
            _digest_expr(previous.covers if previous else "false"),
        )
        layer_stats = [
            df.selectExpr("max(line_id)", *digest_exprs).first()
            for df in _with_layer_ids(self._earlier, first=1)
        ]
        is_valid = previous and [digest for _, digest in previous.earlier] == [
            covered_digest for *_, covered_digest in layer_stats
        ]
        current = HistoryCheckpoint(
            self._last_batch(), [list(stats[:2]) for stats in layer_stats], self.version
        )
        return ReadProgress(previous if is_valid else None, current)

    def changes(self, progress: ReadProgress, columns: list[str]) -> DataFrame:
        """Return builds that are new or differ in `columns`, with `change` 1 for new values and -1 for old values.

        While the earlier layers are unchanged, every newer record is an insert, so older records are not read.
        """
        new_df, (version, checked_after) = self._newer(progress), self.folder.note(
            _CHECKED
        ) or (None, 0)
        version_matches = version and version in (self.version, progress.before.version)
        if (
            version_matches
            and checked_after <= progress.before.batch
            and progress.before.earlier == progress.now.earlier
        ):
            return new_df.selectExpr(*BUILD_KEY_COLUMNS, *columns, "1L AS change")
        affected_df = bitmap_filter(self._layers(), new_df, BUILD_KEY_COLUMNS)
        before_df, after_df = (
            self._current(affected_df.filter(bookmark.covers)).selectExpr(
                *BUILD_KEY_COLUMNS, *columns, f"{sign} AS change"
            )
            for bookmark, sign in zip(progress, (-1, 1))
        )
        return summarize(
            before_df.union(after_df),
            [*BUILD_KEY_COLUMNS, *columns],
            change="sum(change)",
        ).filter("change <> 0")

    def builds_at(
        self,
        progress: ReadProgress,
        groups: DataFrame | None = None,
        /,
        **expressions: str,
    ) -> DataFrame:
        """Return builds as of `progress`, optionally prefiltered to `groups` to avoid shuffling the rest.

        The filter allows false positives. Columns of `groups` must be record columns or `expressions` over them.
        """
        records = self._layers().filter(progress.now.covers)
        if groups is not None:
            records = bitmap_filter(
                records,
                bitmap_filter(
                    with_columns(records, **expressions), groups, groups.columns
                ),
                BUILD_KEY_COLUMNS,
            )
        return self._current(records)

    def append(self, candidates: DataFrame, origin: str = "collected") -> DataFrame:
        """Append and return the candidates (one record per build) that are not already stored.

        The write is atomic. If there are no new records and the index is up to date, nothing is written.
        """
        with self.folder.exclusive():
            new_df = filter_unstored(candidates.selectExpr(*BUILD_RECORD), self.index())
            added, metrics = checkpoint_with_metrics(cluster_by_job(new_df))
            if not metrics["rows"]:
                self.keep_index()
                return added
            with self.folder.batch() as batch:
                self.write_new(batch, added, metrics["rows"], origin, clustered=True)
        return self.records(batches=[batch.number]).drop("origin")

    def keep_index(self) -> None:
        """Persist the index if the stored copy is stale, so the next run need not update it."""
        with self.folder.exclusive():
            self.index()
            if not self._index_is_kept():
                with self.folder.batch() as batch:
                    self.write_new(batch, self.records(batches=[]), 0)

    def write_new(
        self,
        batch: Batch,
        added: DataFrame,
        row_count: int,
        origin: str = "collected",
        clustered: bool = False,
    ) -> None:
        """Write `row_count` records of builds not yet in the `index` to a batch, along with the updated index."""
        index, writes = self.index(), []
        bookmark = self._indexed[0]
        if row_count:
            records = added.selectExpr(*BUILD_RECORD, f"{text(origin)} AS origin")
            path = self.place_for_new(batch)
            writes.append(
                lambda: write_by_job(
                    records, path, ["number"], choose_shard_count(row_count), clustered
                )
            )
            index, bookmark = build_range_index(added, index), bookmark._replace(
                batch=batch.number
            )
        if row_count or not self._index_is_kept():
            writes.append(lambda: index.write.parquet(batch.replace(INDEX)))
            batch.notes[INDEX] = bookmark
        run_concurrently(self.folder.spark, *writes)

    def place_for_new(self, batch: Batch) -> str:
        """Return the batch's output path for builds not yet in the `index`."""
        if _CHECKED not in batch.notes or batch.notes[_CHECKED][0] != self.version:
            batch.notes[_CHECKED] = [self.version, self._last_batch()]
        return batch.extend(RECORDS)

    def adopt(self, history: DataFrame) -> None:
        """Import builds from a table with the `build_history` schema, setting their origin to 'stored'.

        Unlike a `base`, an imported history is deduplicated and can be read without a shuffle.
        """
        builds = latest_records(history).selectExpr(*BUILD_RECORD)
        with self.folder.exclusive():
            if self._earlier or self._batches():
                self.append(builds, origin="stored")
                return
            with self.folder.batch() as batch:
                records = with_columns(builds, origin="'stored'")
                write_by_job(
                    records,
                    self.place_for_new(batch),
                    ["number"],
                    choose_shard_count(history.count()),
                )

    def compact(self) -> None:
        """Compact all records into a single batch."""
        with self.folder.batch() as batch:
            records = self._own()
            write_by_job(
                records,
                batch.replace(RECORDS),
                ["number"],
                choose_shard_count(records.count()),
            )

    def _batches(self) -> list[int]:
        return self.folder.batches(RECORDS) if self._pinned is None else self._pinned

    def _last_batch(self) -> int:
        return max(self._batches(), default=0)

    def _caught_up(self, bookmark: list | None) -> tuple[HistoryCheckpoint, DataFrame]:
        def rebuild_index() -> DataFrame:
            return checkpoint(build_range_index(self.keys()))

        if bookmark is None:
            progress, index = run_concurrently(
                self.folder.spark, lambda: self.progress(None), rebuild_index
            )
            return progress.now, index
        progress = self.progress(bookmark)
        stored_index = self.folder.read(INDEX, NUMBER_RANGES)
        if progress.before is None:
            return progress.now, rebuild_index()
        return progress.now, (
            stored_index
            if progress.at_rest
            else checkpoint(build_range_index(self._newer(progress), stored_index))
        )

    def _index_is_kept(self) -> bool:
        return self.folder.note(INDEX) == list(self._indexed[0])

    def _own(
        self, job: str | None = None, batches: list[int] | None = None
    ) -> DataFrame:
        """Read the records under `path`. `line_id` is a record's original batch; only compacted batches store it."""
        columns = {**STORED_RECORD, "line_id": "bigint", "batch": "bigint", **SHARD}
        records = filter_by_job(
            self.folder.read(
                RECORDS, columns, self._batches() if batches is None else batches
            ),
            job,
        )
        return records.selectExpr(*STORED_RECORD, "coalesce(line_id, batch) AS line_id")

    def _layers(self, job: str | None = None) -> DataFrame:
        layers = [
            self._own(job),
            *(filter_by_job(history, job) for history in self._earlier),
        ]
        return reduce(DataFrame.union, _with_layer_ids(layers))

    def _newer(self, progress: ReadProgress) -> DataFrame:
        """Return the records between two checkpoints, skipping batches and layers that have none."""
        previous, current = progress
        appended_df = self._own(
            batches=[batch for batch in self._batches() if batch > previous.batch]
        )
        layers = (
            [appended_df]
            if previous.earlier == current.earlier
            else [appended_df, *self._earlier]
        )
        return reduce(DataFrame.union, _with_layer_ids(layers)).filter(
            f"({current.covers}) AND NOT ({previous.covers})"
        )

    def _current(self, records: DataFrame) -> DataFrame:
        return (
            one_per_build(records, "layer, line_id DESC") if self._earlier else records
        ).selectExpr(*BUILD_RECORD)


def _with_layer_ids(layers: list[DataFrame], first: int = 0) -> list[DataFrame]:
    return [
        df.selectExpr(*BUILD_RECORD, "line_id", f"{layer} AS layer")
        for layer, df in enumerate(layers, first)
    ]


def _digest_expr(condition: str) -> str:
    """Return a SQL digest of the columns used by the index and statistics, over records matching `condition`."""
    hash_expr = (
        "xxhash64(line_id, job, number, agent, result, start_time, duration_sec)"
    )
    return f"bit_xor(IF({condition}, {hash_expr}, NULL))"
