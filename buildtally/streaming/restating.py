"""Streaming aggregates over `build_history`, where a later record can replace an earlier one of any age.

Only the streaming state holds every build. These jobs consume its `build_changes`, apply them to their own
counts, and recompute results only for the buckets, agents or jobs affected by each micro-batch.
"""

from abc import abstractmethod
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.builds import (
    SUCCEEDED_OR_FAILED,
    FAILED,
    HAS_AGENT,
    KNOWN_RESULT,
)
from buildtally.functions.clock import DAY, HOUR, bucket_start, to_date, add_seconds
from buildtally.operators.agents import detect_agent_alerts
from buildtally.operators.frames import with_columns, summarize, sum_exprs
from buildtally.operators.joins import bitmap_filter
from buildtally.operators.stats import (
    HAS_BUILDS,
    OUTCOMES,
    as_histogram,
    compute_histogram_stats,
)
from buildtally.operators.streaks import init_streak_states, merge_streak_states
from buildtally.schemas import (
    BUILD_KEY,
    BUILD_RECORD,
    METRICS,
    Schema,
    to_ddl,
    select_fields,
)
from buildtally.sinks.batches import MOST_BATCHES, BatchFolder
from buildtally.sinks.keyed_table import KeyedTable
from buildtally.streaming.changes import ARROW_SETTINGS, build_changes
from buildtally.streaming.live_job import LiveJob
from buildtally.workspace import checkpoint_with_metrics

_DAYS = "CAST(collect_set(day) AS ARRAY<STRING>)"
_CELL = dict.fromkeys(["duration_sec", *OUTCOMES], "bigint")
_ALERT = {
    "window_start": "timestamp_ntz",
    "success": "bigint",
    "failure": "bigint",
    "failed_jobs": "bigint",
}
_BREAKAGE = {
    "job": "string",
    "failures": "bigint",
    "broken_at": "timestamp_ntz",
    "last_success_number": "bigint",
}


class _ChangelogJob(LiveJob):
    """Base class for jobs that consume `build_changes` for the result, start time and additional `columns`."""

    settings = ARROW_SETTINGS
    revisits_history = True

    def __init__(self, spark: SparkSession, path: str, columns: Iterable[str]):
        super().__init__(spark, path)
        self.reads = {
            "build_history": {"line_id", *BUILD_KEY, "result", "start_time", *columns}
        }


class LiveStats(_ChangelogJob):
    """Maintains all report metrics per `keys` and non-empty time bucket of `width` seconds.

    Each row also stores a `durations` histogram, so exact percentiles can be recomputed after any change.
    """

    # Ranking already sorts the histogram bins by bucket. Hash aggregation would only cause a redundant sort.
    settings = {
        **ARROW_SETTINGS,
        "spark.sql.execution.useObjectHashAggregateExec": "false",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: tuple[str, ...] = ("job",),
        width: int = DAY,
    ):
        if DAY % width:
            raise ValueError("buckets must divide a day evenly")
        super().__init__(spark, path, [*keys, "duration_sec"])
        self._keys = list(keys)
        self._width = width
        series_schema = {"day": "date", **select_fields(BUILD_RECORD, *keys)}
        schema = {
            **series_schema,
            "bucket": "timestamp_ntz",
            **METRICS,
            "durations": f"array<struct<{to_ddl(_CELL)}>>",
        }
        self.table = KeyedTable(
            spark, f"{path}/stats", schema, [*series_schema, "bucket"]
        )

    def transform(self, records: DataFrame) -> DataFrame:
        predicate = " AND ".join(
            [
                KNOWN_RESULT,
                *(f"{name} IS NOT NULL" for name in (*self._keys, "start_time")),
            ]
        )
        columns = [
            *(key for key in self._keys if key != "job"),
            "result",
            "start_time",
            "duration_sec",
        ]
        bins = as_histogram(
            build_changes(records, columns, predicate), self._keys, weight="change"
        )
        return bins.selectExpr(
            f"{to_date('bucket')} AS day",
            *self._keys,
            f"{bucket_start('bucket', self._width)} AS bucket",
            *_CELL,
        )

    def apply(self, rows: DataFrame, epoch: int) -> None:
        changes, metrics = checkpoint_with_metrics(rows, days=_DAYS)
        if not metrics["rows"] or self.table.folder.note("epoch") == epoch:
            return
        series_keys = ["day", *self._keys]
        bucket_keys = [*series_keys, "bucket"]
        existing = self.table.read(covering=changes.selectExpr(*bucket_keys)).filter(
            _day_filter_expr(metrics["days"])
        )
        # Keep the micro-batch on the left of the union so the result inherits the stream's session settings.
        bins = changes.union(existing.selectExpr(*bucket_keys, "inline(durations)"))
        histogram = summarize(
            bins, [*bucket_keys, "duration_sec"], **sum_exprs(*OUTCOMES)
        )
        durations_expr = (
            f"collect_list(IF({HAS_BUILDS}, struct({', '.join(_CELL)}), NULL))"
        )
        self.table.upsert(
            compute_histogram_stats(histogram, series_keys, durations=durations_expr),
            epoch=epoch,
        )

    def read(self) -> DataFrame:
        return self.table.read().filter(HAS_BUILDS).drop("day", "durations")


class _CountingJob(_ChangelogJob):
    """Sums changes grouped by the `cell` columns and maintains one `result` row per combination of `keys`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        cell: Schema,
        result: Schema,
        keys: list[str],
    ):
        super().__init__(spark, path, cell.keys() & BUILD_RECORD.keys())
        self._cell = cell
        self._keys = keys
        self._counts = BatchFolder(spark, f"{path}/counts")
        self.table = KeyedTable(spark, f"{path}/{name}", result, keys)

    @abstractmethod
    def results(self, cells: DataFrame) -> DataFrame:
        """Return at most one row per group from all its `builds` counts. Retracted rows are upserted as nulls."""

    def apply(self, rows: DataFrame, epoch: int) -> None:
        day_aggs = {"days": _DAYS} if "day" in self._keys else {}
        changes, metrics = checkpoint_with_metrics(
            summarize(rows, self._cell, builds="sum(change)"), **day_aggs
        )
        if not metrics["rows"]:
            return
        if self._counts.note("epoch") != epoch:
            self._count(changes, epoch)
        # Both bitmap filters match the same groups. Only groups with a previous result need a tombstone.
        counts, existing_keys = (
            bitmap_filter(
                df.filter(_day_filter_expr(metrics["days"]) if day_aggs else "true"),
                changes,
                self._keys,
            )
            for df in (self._counted(), self.table.changes().selectExpr(*self._keys))
        )
        self.table.upsert(
            self.results(self._totals(counts)).join(
                existing_keys.distinct(), self._keys, "full"
            )
        )

    def _count(self, changes: DataFrame, epoch: int) -> None:
        with self._counts.batch() as batch:
            compact = len(batch.tables.get("cells", [])) >= MOST_BATCHES
            counts = (
                self._totals(self._counted().union(changes)) if compact else changes
            )
            counts.sortWithinPartitions(*self._keys).write.parquet(
                (batch.replace if compact else batch.extend)("cells")
            )
            batch.notes["epoch"] = epoch

    def _counted(self) -> DataFrame:
        return self._counts.read("cells", {**self._cell, "builds": "bigint"})

    def _totals(self, counts: DataFrame) -> DataFrame:
        return summarize(counts, self._cell, **sum_exprs("builds")).filter("builds > 0")


class LiveBrokenJobs(_CountingJob):
    """Tracks jobs whose latest build failed, using only the last success and later builds of each state entry."""

    def __init__(self, spark: SparkSession, path: str):
        cell = select_fields(BUILD_RECORD, "job", "start_time", "number", "result")
        super().__init__(spark, path, "broken", cell, _BREAKAGE, ["job"])

    def transform(self, records: DataFrame) -> DataFrame:
        def is_since_last_success(jobs: np.ndarray, builds: pa.Table) -> np.ndarray:
            def max_per_job(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
                max_values = np.full(jobs.max() + 1, values.min())
                np.maximum.at(max_values, jobs[mask], values[mask])
                return max_values[jobs]

            starts = builds["start_time"].to_numpy()
            numbers = builds["number"].to_numpy()
            succeeded = pc.equal(builds["result"], "SUCCESS").to_numpy()
            last_success_start = max_per_job(starts, succeeded)
            tied = starts == last_success_start
            return (starts > last_success_start) | (
                tied & (numbers >= max_per_job(numbers, succeeded & tied))
            )

        return build_changes(
            records,
            ["start_time", "number", "result"],
            f"{SUCCEEDED_OR_FAILED} AND start_time IS NOT NULL",
            is_since_last_success,
        )

    def results(self, cells: DataFrame) -> DataFrame:
        return with_columns(
            merge_streak_states(init_streak_states(cells), ["job"]),
            last_success_number="last_success.number",
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("failures > 0")


class LiveAgentAlerts(_CountingJob):
    """Tracks windows in which most of an agent's builds failed. Alerts invalidated by later records are retracted."""

    def __init__(
        self, spark: SparkSession, path: str, hours: int = 6, min_failures: int = 3
    ):
        key_schema = {"day": "date", "agent": "string"}
        cell = {
            **key_schema,
            **select_fields(BUILD_RECORD, "start_time", "result", "job"),
        }
        super().__init__(
            spark,
            path,
            "alerts",
            cell,
            {**key_schema, "alerts": f"array<struct<{to_ddl(_ALERT)}>>"},
            list(key_schema),
        )
        self._hours = hours
        self._min_failures = min_failures

    def transform(self, records: DataFrame) -> DataFrame:
        """Bucket builds by hour, once per day on which one of their windows starts. Keep `job` only for failures."""
        changes = build_changes(
            records,
            ["agent", "start_time", "result"],
            f"{SUCCEEDED_OR_FAILED} AND {HAS_AGENT}",
        )
        first_day = to_date(add_seconds("start_time", (1 - self._hours) * HOUR))
        daily_changes = changes.selectExpr(
            "*", f"explode(sequence({first_day}, {to_date('start_time')})) AS day"
        )
        return with_columns(
            daily_changes,
            start_time=bucket_start("start_time", HOUR),
            job=f"IF({FAILED}, job, NULL)",
        )

    def results(self, cells: DataFrame) -> DataFrame:
        alerts = detect_agent_alerts(
            cells, self._keys, self._hours, self._min_failures, weight="builds"
        )
        same_day_alerts = alerts.filter(f"{to_date('window_start')} = day")
        return summarize(
            same_day_alerts,
            self._keys,
            alerts=f"collect_list(struct({', '.join(_ALERT)}))",
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr("agent", "inline(alerts)")


def _day_filter_expr(days: list[str]) -> str:
    """Build an IN predicate with at most one literal per calendar day. Literals enable Parquet predicate pushdown."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return f"day IN ({literals})"
