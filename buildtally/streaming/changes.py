"""Convert a stream of upserts into a changelog of additive deltas."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from buildtally.functions.clock import EPOCH, from_micros
from buildtally.operators.frames import with_columns, drop_nulls
from buildtally.schemas import BUILD_RECORD

BLOCK_BITS = 8

# Must not change once a stream has started: after a restart, each build must hash to the same state entry.
STATE_ENTRIES = 1024

# A task buffers about `ROWS_PER_DEAL` records, groups them by state entry, and serializes each group in chunks
# of at most `ROWS_PER_PARCEL` rows.
ROWS_PER_DEAL = 500_000
ROWS_PER_PARCEL = 1000

# With any lower byte limit, Spark measures the Arrow batch after every row, which costs more than filling it.
# Records are narrow and chunks have a bounded size, so a row limit is sufficient.
ARROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}

# Returns a mask of the builds to include from a state entry. Receives each build's dictionary-encoded job and a
# table of the builds with their `number` and columns. Timestamps are microseconds since the Unix epoch.
View = Callable[[np.ndarray, pa.Table], np.ndarray]


def build_changes(
    records: DataFrame, columns: list[str], counts: str, view: View | None = None
) -> DataFrame:
    """Return a changelog of each build's `job` and `columns`, with `change` +1 for additions and -1 for retractions.

    A build is counted while its latest record satisfies the `counts` predicate. That record is kept in keyed state,
    so a newer record retracts exactly its contribution however late it arrives. Stale and duplicate records have
    no effect.

    Accessing a state entry costs far more than processing a build, so blocks of a job's consecutive build numbers
    are hashed into `STATE_ENTRIES` compressed tables. Small jobs share an entry, and a large job is distributed
    across all of them. Records enter and leave the stateful operator as serialized Arrow chunks, so Spark does not
    have to shuffle, sort and convert them row by row.
    """

    def encode_jobs(builds: pa.Table) -> np.ndarray:
        return (
            builds["job"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )

    def get_latest_indices(job_codes: np.ndarray, builds: pa.Table) -> np.ndarray:
        """Return the row index of each build's latest record. Ties on `line_id` resolve to the later row."""
        numbers = builds["number"].to_numpy()
        order = np.lexsort((builds["line_id"].to_numpy(), numbers, job_codes))
        return order[
            np.append(
                (np.diff(job_codes[order]) != 0) | (np.diff(numbers[order]) != 0), True
            )
        ]

    def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += len(batch)
            if num_rows >= ROWS_PER_DEAL:
                yield pa.Table.from_batches(buffer).combine_chunks()
                buffer, num_rows = [], 0
        if num_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()

    def serialize_chunks(batch: pa.RecordBatch) -> list[bytes]:
        starts = range(0, len(batch), ROWS_PER_PARCEL)
        return [
            batch.slice(start, ROWS_PER_PARCEL).serialize().to_pybytes()
            for start in starts
        ]

    def partition_by_entry(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate records and serialize them in chunks per state entry.

        The stateful operator has no map-side combine, so frequently updated builds are reduced here before the shuffle.
        """
        for builds in buffer_batches(batches):
            entries = builds["entry"].to_numpy()
            latest_indices = get_latest_indices(encode_jobs(builds), builds)
            latest_indices = latest_indices[
                np.argsort(entries[latest_indices], kind="stable")
            ]
            (sorted_batch,) = (
                builds.select(state_schema.names)
                .take(latest_indices)
                .cast(state_schema)
                .to_batches()
            )
            entry_ids, starts, sizes = np.unique(
                entries[latest_indices], return_index=True, return_counts=True
            )
            chunks_by_entry = [
                serialize_chunks(sorted_batch.slice(start, size))
                for start, size in zip(starts, sizes)
            ]
            chunks = [
                chunk for entry_chunks in chunks_by_entry for chunk in entry_chunks
            ]
            yield pa.record_batch(
                {
                    "entry": entry_ids.repeat(list(map(len, chunks_by_entry))),
                    "parcel": chunks,
                }
            )

    def update_state(
        _: tuple, input_pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        def filter_counted(indices: np.ndarray) -> np.ndarray:
            indices = indices[builds["counts"].to_numpy()[indices]]
            return (
                indices[view(job_codes[indices], builds.take(indices))]
                if view and len(indices)
                else indices
            )

        new_batches = [
            pa.ipc.read_record_batch(chunk, state_schema)
            for pdf in input_pdfs
            for chunk in pdf["parcel"]
        ]
        tables = [pa.Table.from_batches(new_batches)]
        num_new_rows = sum(map(len, new_batches))
        if state.exists:
            tables.append(
                pq.ParquetFile(pa.BufferReader(state.get[0])).read(use_threads=False)
            )
        builds = pa.concat_tables(tables).combine_chunks()
        job_codes = encode_jobs(builds)
        latest_indices = get_latest_indices(job_codes, builds)

        buffer = pa.BufferOutputStream()
        pq.write_table(
            builds.take(latest_indices),
            buffer,
            compression="zstd",
            use_dictionary=string_cols,
            write_statistics=False,
        )
        state.update((buffer.getvalue().to_pybytes(),))

        deltas = np.zeros(len(builds), np.int64)
        deltas[filter_counted(latest_indices)] += 1
        deltas[filter_counted(np.arange(num_new_rows, len(builds)))] -= 1
        if len(indices := np.flatnonzero(deltas)):
            changes = (
                builds.select(output_cols)
                .take(indices)
                .append_column("change", [deltas[indices]])
            )
            yield pd.DataFrame(
                {
                    "parcel": [
                        chunk
                        for batch in changes.to_batches()
                        for chunk in serialize_chunks(batch)
                    ]
                }
            )

    def deserialize_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.ipc.read_record_batch(chunk.as_py(), output_schema)
                for chunk in batch["parcel"]
            )

    # NumPy converts integer columns with nulls to floats, losing precision. Numbers and timestamps are therefore
    # stored as non-null integers, with a bitmask recording which columns were null.
    null_mask_expr = " + ".join(
        [
            "0",
            *(f"IF({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(columns)),
        ]
    )
    filled_exprs = map(_fill_null_expr, dict.fromkeys(["job", "number", *columns]))
    input_df = drop_nulls(records, ["number", "line_id"]).selectExpr(
        *filled_exprs,
        "line_id",
        f"({counts}) IS TRUE AS counts",
        f"{null_mask_expr} AS nulls",
    )
    input_schema = to_arrow_schema(input_df.schema)
    state_schema = pa.schema(
        {
            field.name: pa.int64() if pa.types.is_timestamp(field.type) else field.type
            for field in input_schema
        }
    )
    string_cols = [name for name, dtype in input_df.dtypes if dtype == "string"]
    output_cols = ["job", "nulls", *columns]
    keyed_df = with_columns(
        input_df,
        entry=f"pmod(xxhash64(job, shiftright(number, {BLOCK_BITS})), {STATE_ENTRIES})",
    )
    input_chunks_df = keyed_df.mapInArrow(
        partition_by_entry, "entry bigint, parcel binary"
    )
    output_chunks_df = input_chunks_df.groupBy("entry").applyInPandasWithState(
        update_state,
        "parcel binary",
        "builds binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    output_schema = pa.schema(
        [*map(state_schema.field, output_cols), ("change", pa.int64())]
    )
    changes_df = output_chunks_df.mapInArrow(
        deserialize_chunks, from_arrow_schema(output_schema)
    )
    restored_exprs = (
        f"IF((nulls & {1 << bit}) = 0, {_restore_type_expr(name)}, NULL) AS {name}"
        for bit, name in enumerate(columns)
    )
    return changes_df.selectExpr("job", *restored_exprs, "change")


def _fill_null_expr(name: str) -> str:
    if BUILD_RECORD[name] == "string":
        return name
    return f"coalesce({name}, {EPOCH if BUILD_RECORD[name] == 'timestamp_ntz' else 0}) AS {name}"


def _restore_type_expr(name: str) -> str:
    return from_micros(name) if BUILD_RECORD[name] == "timestamp_ntz" else name
