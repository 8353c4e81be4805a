"""Incremental build ingestion that persists state between runs to avoid reprocessing.

In addition to the records and their index, the history directory contains these state tables:

    ledger        the outcome of every resolved response
    pending       decoded, eligible responses whose build is not listed yet
    awaited       builds that are listed but not stored yet
    listings      processed listings, and whether each was usable
    listed_jobs   jobs that have a usable listing

Each run commits these tables atomically with its input checkpoint, so an interruption never loses or duplicates data.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from buildtally.functions.clock import to_date
from buildtally.operators.frames import (
    with_columns,
    empty_frame,
    top_n_per_group,
    summarize,
)
from buildtally.operators.history import BUILD_KEY_COLUMNS, join_builds
from buildtally.operators.joins import salted_join
from buildtally.operators.ledger import (
    LEDGER_ROW,
    PENDING_ANSWER,
    REJECTED,
    UNREADABLE,
    prepare_responses,
    resolve_responses,
)
from buildtally.operators.listings import considered_entries, explode_listings
from buildtally.operators.number_ranges import filter_unstored
from buildtally.operators.records import GATED_BUILDS, RecordRules
from buildtally.schemas import BUILD_KEY, BUILD_RECORD, INPUT_TABLES
from buildtally.sinks.history_table import HistoryTable
from buildtally.sinks.set_aside import Quarantine
from buildtally.sources.answers import USABLE, decode_listings
from buildtally.sources.arrivals import (
    FileChanges,
    FileCheckpoint,
    detect_file_changes,
    filter_unseen_rows,
)
from buildtally.sources.tables import has_table, read_table
from buildtally.workspace import checkpoint, checkpoint_with_metrics, run_concurrently

DAYS_PER_BATCH = 14

_LISTINGS = "job_listings"
_DETAILS = "build_details"
_RESPONSES = "detail_responses"
_SOURCES = {_DETAILS: "decoded", _RESPONSES: "raw"}
_TABLE_SCHEMAS = {
    "ledger": LEDGER_ROW,
    "pending": PENDING_ANSWER,
    "awaited": BUILD_KEY,
    "listings": {"listing_id": "bigint", "job": "string", "usable": "boolean"},
    "listed_jobs": {"job": "string"},
}

# Takes the usable listings and the index of stored builds, and returns the builds to treat as listed.
_EntryBuilder = Callable[[DataFrame, DataFrame], DataFrame]


class CollectionResult(NamedTuple):
    """The records that a run `added`, and the jobs that have a usable listing in its input."""

    added: DataFrame
    listed_jobs: DataFrame


class _Arrivals(NamedTuple):
    """Unprocessed rows and file checkpoints per input table, plus the jobs from previously processed listings."""

    rows: dict[str, DataFrame]
    marks: dict[str, FileCheckpoint]
    listed_jobs: DataFrame

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "_Arrivals":
        return self._replace(
            rows={table: transform(df) for table, df in self.rows.items()}
        )


class _ListingResult(NamedTuple):
    """A run's decoded `listings`, all listed `builds` that are not stored, and all `jobs` with a usable listing."""

    listings: DataFrame
    builds: DataFrame
    jobs: DataFrame
    highest_id: int | None
    unusable: int


class Collector:
    """Incrementally updates a build history from the listings and responses in an input directory.

    Each run reads new input, the index of stored build numbers and the pending state. Input is decoded at most once,
    and responses for stored builds are never decoded. Unusable rows are quarantined with a reason.
    Unless `mixed` is set, raw responses are read only if there is no table of decoded responses.
    """

    def __init__(
        self,
        history: HistoryTable,
        rules: RecordRules = GATED_BUILDS,
        mixed: bool = True,
    ):
        self._history = history
        self._folder = history.folder
        self._spark = history.folder.spark
        self._rules = rules
        self._mixed = mixed

    def run(
        self,
        input_dir: str,
        day: date,
        jobs: DataFrame | None = None,
        job: str | None = None,
    ) -> CollectionResult:
        """Process all new input, or only the input for one `job`, as a single run dated `day`.

        New jobs use their full listing; known jobs use only their latest builds. If `jobs` is given, only builds of
        those jobs are stored. Other jobs' builds stay pending until a run includes them.
        """
        with self._folder.exclusive():
            arrivals, _ = run_concurrently(
                self._spark,
                partial(self._arrivals, input_dir, job),
                self._history.index,
            )
            dated_arrivals = arrivals.each(lambda df: _with_day(df, day))
            return self._take(
                dated_arrivals if job is None else dated_arrivals._replace(marks={}),
                [day],
                considered_entries,
                jobs,
            )

    def run_daily(
        self,
        input_dir: str,
        until: date = date.max,
        days_per_batch: int = DAYS_PER_BATCH,
    ) -> None:
        """Run once for each day through `until` that has fetched data, considering every listed build number.

        Late-arriving data is assigned to the latest run day. During a backfill, up to `days_per_batch` daily runs
        share their Spark jobs and a single commit. Batching does not affect the outcome of any response.
        """
        with self._folder.exclusive():
            run_day_expr = f"greatest({to_date('fetched_at')}, DATE '{self._folder.note('last_run') or date.min}')"
            arrivals = self._arrivals(input_dir).each(
                lambda df: with_columns(df, day=run_day_expr)
            )
            # Safe to collect to the driver: one row per calendar day.
            distinct_days = reduce(
                DataFrame.union, (df.select("day") for df in arrivals.rows.values())
            ).distinct()
            days = sorted(day for (day,) in distinct_days.collect())
            for batch_days in batched(
                (day for day in days if day <= until), days_per_batch
            ):
                batch_arrivals = arrivals.each(
                    lambda df: df.filter(
                        f"day BETWEEN DATE '{batch_days[0]}' AND DATE '{batch_days[-1]}'"
                    )
                )
                batch_arrivals = (
                    batch_arrivals
                    if batch_days[-1] == days[-1]
                    else batch_arrivals._replace(marks={})
                )
                result = self._take(
                    batch_arrivals,
                    batch_days,
                    lambda listings, _: explode_listings(listings, ["day"]),
                    jobs=None,
                )
                arrivals = arrivals._replace(listed_jobs=result.listed_jobs)

    def ledger(self) -> DataFrame:
        """Return every response received so far, with its outcome (`fate`) and the day it was resolved."""
        committed_tables = self._folder.marker().tables
        resolved, pending = (
            self._folder.read(
                name, _TABLE_SCHEMAS[name], committed_tables.get(name, [])
            )
            for name in ("ledger", "pending")
        )
        return resolved.union(
            with_columns(
                pending, fate="'pending'", settled_day="date(NULL)"
            ).selectExpr(*LEDGER_ROW)
        )

    def table(self, name: str) -> DataFrame:
        """Read one of the state tables persisted between runs."""
        return self._folder.read(name, _TABLE_SCHEMAS[name])

    def compact(self) -> None:
        """Compact each append-only state table into a single batch."""
        with self._folder.batch() as batch:
            for name, sort_columns in {
                "ledger": ["source", "answer_id"],
                "listings": ["listing_id"],
            }.items():
                self.table(name).orderBy(*sort_columns).write.parquet(
                    batch.replace(name)
                )

    def _arrivals(self, input_dir: str, job: str | None = None) -> _Arrivals:
        response_tables = [
            table for table in _SOURCES if has_table(self._spark, input_dir, table)
        ]
        tables = [
            _LISTINGS,
            *(response_tables if self._mixed else response_tables[:1] or [_DETAILS]),
        ]
        file_checkpoints = self._folder.note("files_read") or {}
        watermarks = self._folder.note("highest_ids") or {}
        file_changes = detect_file_changes(
            self._spark,
            input_dir,
            {table: file_checkpoints.get(table) for table in tables},
        )
        listings = self.table("listings")
        ledger = self.ledger()
        seen_response_ids = {
            table: ledger.filter(f"source = '{source}'").select("answer_id")
            for table, source in _SOURCES.items()
        }
        seen_by_table = {_LISTINGS: listings, **seen_response_ids}

        def read_new_rows(table: str, changes: FileChanges | None) -> DataFrame:
            if changes is None:
                return empty_frame(self._spark, INPUT_TABLES[table])
            df = read_table(
                self._spark, input_dir, table, job, changes.condition, spread=False
            )
            return filter_unseen_rows(df, seen_by_table[table], watermarks.get(table))

        new_rows = run_concurrently(
            self._spark,
            *(
                partial(read_new_rows, table, file_changes.get(table))
                for table in seen_by_table
            ),
        )
        listed_jobs = self.table("listed_jobs")
        if file_changes[_LISTINGS].before is None and _LISTINGS in watermarks:
            input_listing_ids = read_table(
                self._spark, input_dir, _LISTINGS, spread=False
            ).select("listing_id")
            listed_jobs = (
                listings.filter("usable")
                .join(input_listing_ids.distinct(), "listing_id", "left_semi")
                .select("job")
            )
        return _Arrivals(
            dict(zip(seen_by_table, new_rows)),
            {table: changes.now for table, changes in file_changes.items()},
            listed_jobs,
        )

    def _take(
        self,
        arrivals: _Arrivals,
        days: Sequence[date],
        entry_builder: _EntryBuilder,
        jobs: DataFrame | None,
    ) -> CollectionResult:
        """Process and commit the runs for `days`. Pending work from earlier runs is assigned to the first day."""
        stored_index = self._history.index()
        listing_result, (responses, max_ids) = run_concurrently(
            self._spark,
            partial(
                self._read_listings, arrivals, days[0], stored_index, entry_builder
            ),
            partial(self._read_answers, arrivals, days[0], stored_index),
        )
        eligible_builds = listing_result.builds
        if jobs is not None:
            eligible_builds = salted_join(
                eligible_builds,
                jobs.select("job").join(listing_result.jobs, "job"),
                ["job"],
                "number",
                "left_semi",
            )
        outcomes, counts = resolve_responses(responses, eligible_builds, self._rules)
        added = outcomes.filter("fate = 'stored'")
        append_tables = {
            "ledger": outcomes.filter("fate <> 'pending'"),
            "listings": with_columns(listing_result.listings, usable=USABLE),
        }
        overwrite_tables = {
            "pending": outcomes.filter("fate = 'pending'"),
            "awaited": join_builds(listing_result.builds, added, "left_anti"),
            "listed_jobs": listing_result.jobs,
        }

        def write_state_table(name: str, df: DataFrame) -> None:
            df.selectExpr(*_TABLE_SCHEMAS[name]).write.parquet(
                (batch.extend if name in append_tables else batch.replace)(name)
            )

        with self._folder.batch() as batch:
            run_concurrently(
                self._spark,
                partial(self._history.write_new, batch, added, counts["stored"]),
                *(
                    partial(write_state_table, name, df)
                    for name, df in (append_tables | overwrite_tables).items()
                ),
                *self._setting_aside(listing_result, outcomes, counts),
            )
            batch.notes |= {
                "highest_ids": _advance_watermarks(
                    batch.notes.get("highest_ids", {}),
                    {**max_ids, _LISTINGS: listing_result.highest_id},
                ),
                "files_read": batch.notes.get("files_read", {}) | arrivals.marks,
                "last_run": days[-1].isoformat(),
            }
        return CollectionResult(
            added.selectExpr(*BUILD_RECORD), self.table("listed_jobs")
        )

    def _read_listings(
        self,
        arrivals: _Arrivals,
        first_day: date,
        stored_index: DataFrame,
        entry_builder: _EntryBuilder,
    ) -> _ListingResult:
        deduplicated = top_n_per_group(
            arrivals.rows[_LISTINGS], ["listing_id"], "listing_id"
        )
        listings, metrics = checkpoint_with_metrics(
            decode_listings(deduplicated, keeping=["day"]),
            highest="max(listing_id)",
            unusable=f"count_if(NOT {USABLE})",
        )
        usable_listings = listings.filter(USABLE)
        pending_builds = _with_day(self.table("awaited"), first_day)
        listed_builds = (
            entry_builder(usable_listings, stored_index)
            .selectExpr(*BUILD_KEY, "day")
            .union(pending_builds)
        )
        builds = checkpoint(
            filter_unstored(
                summarize(listed_builds, BUILD_KEY_COLUMNS, day="min(day)"),
                stored_index,
            )
        )
        jobs = arrivals.listed_jobs.union(usable_listings.select("job")).distinct()
        return _ListingResult(
            listings, builds, jobs, metrics["highest"], metrics["unusable"]
        )

    def _read_answers(
        self, arrivals: _Arrivals, first_day: date, stored_index: DataFrame
    ) -> tuple[DataFrame, dict]:
        """Return the new and pending responses, and their maximum ID per source table."""
        new_responses = (arrivals.rows[table] for table in _SOURCES)
        pending = _with_day(self.table("pending"), first_day)
        responses = prepare_responses(
            *new_responses,
            pending,
            stored_index,
            self._rules,
            due=f"day = DATE '{first_day}'",
        )
        max_id_exprs = {
            table: f"max(IF(source = '{source}', answer_id, NULL))"
            for table, source in _SOURCES.items()
        }
        responses, metrics = checkpoint_with_metrics(responses, **max_id_exprs)
        return responses, {table: metrics[table] for table in max_id_exprs}

    def _setting_aside(
        self, listing_result: _ListingResult, responses: DataFrame, counts: dict
    ) -> list[Callable[[], None]]:
        quarantine = Quarantine(self._spark, self._folder.path)
        rejected = responses.filter(REJECTED)
        categories = [
            (
                "listings",
                listing_result.unusable,
                with_columns(
                    listing_result.listings.filter(f"NOT {USABLE}"), reason="status"
                ),
            ),
            (
                "answers",
                counts["unreadable"],
                with_columns(rejected.filter(UNREADABLE), response_id="answer_id"),
            ),
            (
                "fetches",
                counts["unfit"],
                with_columns(
                    rejected.filter(f"NOT {UNREADABLE}"), fetch_id="answer_id"
                ),
            ),
        ]
        return [
            partial(quarantine.put, category, df)
            for category, count, df in categories
            if count
        ]


def _with_day(df: DataFrame, day: date) -> DataFrame:
    return with_columns(df, day=f"DATE '{day}'")


def _advance_watermarks(
    watermarks: dict[str, int], max_ids: dict[str, int | None]
) -> dict[str, int]:
    return watermarks | {
        table: max(max_id, watermarks.get(table, max_id))
        for table, max_id in max_ids.items()
        if max_id is not None
    }
