"""Atomic multi-table writes: plain Spark output directories, committed by writing a manifest file last.

    <path>/<table>/batch=<time>/...   one run's data files for a table
    <path>/_batches/7                 manifest version 7, listing the batches of every table

Readers use the latest manifest, so they never see uncommitted files. Nothing is overwritten.
"""

import json
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from buildtally.errors import FolderBusyError, MissingTableError
from buildtally.operators.frames import empty_frame
from buildtally.schemas import Schema, to_ddl
from buildtally.sinks.folders import Folder
from buildtally.sinks.lock import writer_lock

# A table that a stream appends to is compacted into one batch once it reaches this many batches.
MOST_BATCHES = 256


class Manifest(NamedTuple):
    """A committed version: each table's batch IDs, oldest first, and the metadata (`notes`) saved for later runs."""

    number: int
    tables: dict[str, list[int]]
    notes: dict[str, Any]


class Batch:
    """One run's pending writes. `notes` holds JSON-serializable metadata, initialized from the previous commit."""

    def __init__(self, folder: "BatchFolder", before: Manifest):
        self.number = max(
            [
                time.time_ns() // 1000,
                *(batch_ids[-1] + 1 for batch_ids in before.tables.values()),
            ]
        )
        self.tables = dict(before.tables)
        self.notes = dict(before.notes)
        self._folder = folder

    def extend(self, table: str) -> str:
        """Register this batch as an append to the table and return its output path."""
        self.tables[table] = [*self.tables.get(table, []), self.number]
        return self._folder.location(table, self.number)

    def replace(self, table: str) -> str:
        """Register this batch as a full replacement of the table and return its output path."""
        self.tables[table] = []
        return self.extend(table)


class BatchFolder:
    """An output directory written in atomic batches. An instance must not be shared by concurrent runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._root = Folder(spark, path)
        self._markers = self._root.subfolder("_batches")
        self._marker_under_lock: Manifest | None = None

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Hold the writer lock so that reads are still valid when the next batch is written. Reentrant."""
        if self._marker_under_lock:
            yield
            return
        with writer_lock(self._root):
            self._marker_under_lock = self.marker()
            try:
                yield
            finally:
                self._marker_under_lock = None

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        """Yield a new batch and commit it on exit, unless the block raises or another run has committed first."""
        with self.exclusive():
            previous_manifest = self.marker()
            batch = Batch(self, previous_manifest)
            yield batch
            version = previous_manifest.number + 1
            content = json.dumps({"tables": batch.tables, "notes": batch.notes})
            try:
                self._markers.write(str(version), content)
            except FileExistsError:
                raise FolderBusyError(
                    f"another run has written to {self.path} in the meantime"
                ) from None
            self._marker_under_lock = Manifest(version, **json.loads(content))

    def marker(self) -> Manifest:
        """Return the latest manifest, or an empty one with version 0 if nothing has been committed."""
        if self._marker_under_lock:
            return self._marker_under_lock
        version = max(map(int, filter(str.isdigit, self._markers.names())), default=0)
        return (
            Manifest(version, **json.loads(self._markers.read(str(version))))
            if version
            else Manifest(0, {}, {})
        )

    def batches(self, table: str) -> list[int]:
        """Return a table's committed batch IDs, oldest first."""
        return self.marker().tables.get(table, [])

    def note(self, key: str) -> Any:
        """Return the latest committed metadata value for a key, or None."""
        return self.marker().notes.get(key)

    def location(self, table: str, batch_id: int) -> str:
        """Return the path of a table's batch partition."""
        return f"{self.path}/{table}/batch={batch_id}"

    def read(
        self, table: str, schema: Schema, batch_ids: list[int] | None = None
    ) -> DataFrame:
        """Read a table, or only the given batches. The schema may include the `batch` partition column."""
        batch_ids = self.batches(table) if batch_ids is None else batch_ids
        if not batch_ids:
            return empty_frame(self.spark, schema)
        locations = [self.location(table, batch_id) for batch_id in batch_ids]
        df = self.spark.read.load(
            locations, "parquet", to_ddl(schema), basePath=f"{self.path}/{table}"
        )
        return df.selectExpr(*schema)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[Callable[[str], str]]:
    """Atomically replace tables under `path`. Yields a function that maps a table name to its output path."""
    with BatchFolder(spark, path).batch() as batch:
        yield batch.replace


def read_committed_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the latest committed version of a table."""
    return read_committed_tables(spark, path, table)[0]


def read_committed_tables(
    spark: SparkSession, path: str, *tables: str
) -> list[DataFrame]:
    """Read several tables from one consistent snapshot, even if another run commits concurrently."""
    folder = BatchFolder(spark, path)
    table_batches = folder.marker().tables
    if not table_batches.keys() >= set(tables):
        raise MissingTableError(f"no run has been completed in {path}")
    locations = {
        table: [folder.location(table, batch_id) for batch_id in table_batches[table]]
        for table in tables
    }
    return [
        spark.read.parquet(*locations[table], basePath=f"{path}/{table}").drop("batch")
        for table in tables
    ]
