"""Quarantine rejected input with its rejection reason so that nothing is silently dropped."""

import logging

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.builds import FINISHED, TIMESTAMPS_OUT_OF_RANGE
from buildtally.operators.records import get_rejected_fetches
from buildtally.schemas import INPUT_TABLES, Schema, select_fields
from buildtally.sinks.keyed_table import KeyedTable

log = logging.getLogger(__name__)

_FETCH_COLUMNS = (
    "fetch_id",
    "job",
    "number",
    "fetched_at",
    "result",
    "duration_ms",
    "timestamp_ms",
    "built_on",
)
# The first two columns of each schema form the table's key.
_QUARANTINE_SCHEMAS: dict[str, Schema] = {
    "lines": INPUT_TABLES["history_lines"],
    "listings": INPUT_TABLES["job_listings"],
    "answers": INPUT_TABLES["detail_responses"],
    "fetches": select_fields(INPUT_TABLES["build_details"], *_FETCH_COLUMNS),
}


class Quarantine:
    """The deduplicated quarantine tables `lines`, `listings`, `answers` and `fetches` under `<folder>/set_aside`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = f"{folder}/set_aside"

    def read(self, table_name: str) -> DataFrame:
        """Return the quarantined rows with their `reason`."""
        return self._table(table_name).read()

    def add(self, table_name: str, df: DataFrame, reason_expr: str = "reason") -> None:
        """Quarantine rows, skipping those already quarantined by an earlier run."""
        self._table(table_name).insert(
            df.selectExpr(
                *_QUARANTINE_SCHEMAS[table_name], f"{reason_expr} AS reason"
            ).distinct()
        )

    def put(self, table_name: str, df: DataFrame) -> None:
        """Upsert distinct rows with their `reason` without checking existing rows. Repeats are deduplicated on read."""
        self._table(table_name).upsert(df)

    def add_impossible_times(self, details: DataFrame) -> None:
        """Quarantine fetches of finished builds with out-of-range timestamps and log a warning."""
        out_of_range_df = details.filter(f"{FINISHED} AND {TIMESTAMPS_OUT_OF_RANGE}")
        if count := out_of_range_df.count():
            self.add("fetches", get_rejected_fetches(out_of_range_df))
            log.warning(
                "%d fetches lie outside the years 1 to 9999 and were set aside in %s",
                count,
                self._path,
            )

    def _table(self, table_name: str) -> KeyedTable:
        schema = _QUARANTINE_SCHEMAS[table_name]
        return KeyedTable(
            self._spark,
            f"{self._path}/{table_name}",
            {**schema, "reason": "string"},
            list(schema)[:2],
        )
