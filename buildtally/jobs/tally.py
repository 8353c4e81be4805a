"""Persist the history aggregates that reports need, so that later runs avoid rereading old records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.clock import HOUR
from buildtally.functions.literals import timestamp_literal
from buildtally.operators.stats import (
    HISTOGRAM_COUNTS,
    as_histogram,
    rebucket_histogram,
)
from buildtally.sinks.batches import BatchFolder
from buildtally.sinks.history_table import HistoryTable

SERIES_KEYS = ["job", "agent"]

_CELLS_TABLE = "cells"
_CELL_SCHEMA = {
    "job": "string",
    "agent": "string",
    "bucket": "timestamp_ntz",
    **dict.fromkeys(["duration_sec", *HISTOGRAM_COUNTS], "bigint"),
}


class HourlyHistogram:
    """Duration histogram by job, agent and hour. Builds before the longest range roll up into one row per series."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = BatchFolder(spark, path)

    def catch_up(self, history: HistoryTable, since: datetime) -> DataFrame:
        """Merge in the builds added or replaced since the last call, and return the histogram for the cutoff `since`.

        Rolled-up hours cannot be split again, so moving `since` earlier triggers a full recompute.
        """
        with self._folder.exclusive():
            previous_cutoff = self._folder.note("since")
            can_resume = (
                previous_cutoff and datetime.fromisoformat(previous_cutoff) <= since
            )
            progress = history.progress(
                self._folder.note("bookmark") if can_resume else None
            )
            cells = self._folder.read(_CELLS_TABLE, _CELL_SCHEMA)
            if progress.before == progress.now:
                return cells
            if progress.before is None:
                cells = as_histogram(history.builds_at(progress), SERIES_KEYS)
            elif not progress.at_rest:
                changes = history.changes(
                    progress, ["agent", "result", "start_time", "duration_sec"]
                )
                cells = cells.union(as_histogram(changes, SERIES_KEYS, weight="change"))
            with self._folder.batch() as batch:
                _roll_up_cells(cells, since).write.parquet(batch.replace(_CELLS_TABLE))
                batch.notes |= {"bookmark": progress.now, "since": since.isoformat()}
            return self._folder.read(_CELLS_TABLE, _CELL_SCHEMA)


def compute_hourly_histogram(builds: DataFrame, since: datetime) -> DataFrame:
    """Compute the hourly histogram of `builds` from scratch."""
    return _roll_up_cells(as_histogram(builds, SERIES_KEYS), since)


def _roll_up_cells(cells: DataFrame, since: datetime) -> DataFrame:
    return rebucket_histogram(
        cells, SERIES_KEYS, HOUR, timestamp_literal(since)
    ).filter("builds > 0")
