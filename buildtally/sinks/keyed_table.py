"""A merge-on-read table: writers append changed rows and readers select the latest rows per key."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from buildtally.operators.frames import over
from buildtally.operators.joins import bitmap_filter
from buildtally.schemas import Schema
from buildtally.sinks.batches import MOST_BATCHES, BatchFolder
from buildtally.workspace import checkpoint_with_metrics

_ROWS = "rows"


class KeyedTable:
    """A table with one or a few rows per key. Files are sorted by key for data skipping on the leading columns."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema, keys: list[str]):
        self.folder = BatchFolder(spark, path)
        self._schema = schema
        self._keys = keys

    def read(self, covering: DataFrame | None = None) -> DataFrame:
        """Return the latest rows per key. `covering` prefilters on some key columns and allows false positives."""
        rows = self.folder.read(_ROWS, {**self._schema, "batch": "bigint"})
        rows = (
            rows
            if covering is None
            else bitmap_filter(rows, covering, covering.columns)
        )
        ranked_df = rows.selectExpr(
            "*", f"rank() {over(self._keys, 'batch DESC')} AS _age"
        )
        return ranked_df.filter("_age = 1").selectExpr(*self._schema)

    def changes(self, batches: list[int] | None = None) -> DataFrame:
        """Return all row versions as written, optionally limited to `batches`."""
        return self.folder.read(_ROWS, self._schema, batches)

    def upsert(self, rows: DataFrame, whole: bool = False, **notes: Any) -> DataFrame:
        """Upsert rows by key, or overwrite the table if `whole` is set, and return the written rows."""
        sorted_df = rows.selectExpr(*self._schema).sortWithinPartitions(
            *map(expr, self._keys)
        )
        with self.folder.batch() as batch:
            sorted_df.write.parquet(
                batch.replace(_ROWS) if whole else batch.extend(_ROWS)
            )
            batch.notes |= notes
        if len(batch.tables[_ROWS]) >= MOST_BATCHES:
            self.compact()
        return self.changes([batch.number])

    def insert(self, rows: DataFrame) -> None:
        """Insert rows with new keys, skipping the write if there are none. Keys must not be null."""
        with self.folder.exclusive():
            rows, metrics = checkpoint_with_metrics(rows)
            if metrics["rows"] and self.folder.batches(_ROWS):
                existing_df = self.read(covering=rows.selectExpr(*self._keys))
                rows, metrics = checkpoint_with_metrics(
                    rows.join(existing_df, self._keys, "left_anti")
                )
            if metrics["rows"]:
                self.upsert(rows)

    def compact(self) -> None:
        """Compact the current rows into a single batch, so readers no longer see older versions."""
        with self.folder.exclusive():
            self.upsert(self.read(), whole=True)
