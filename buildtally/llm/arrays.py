"""Utilities for vectorized, memory-bounded processing of Arrow batches inside a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 21
CACHE_BYTES = 1 << 25
_ROWS_PER_BATCH = 1024


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `func` on a few megabytes of rows at a time, regardless of Spark's batch size.

    Oversized rows are never split. Each task gets its own copy of `func`, so any cache in it lasts for that task.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in split_by_size(
                size(batch).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield func(batch[row_slice])

    return arrow_udf(apply, return_type)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of `batches` as dicts, converting them to Python values in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def batch_rows(
    rows: Iterable[dict], schema: pa.Schema, size: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of a few megabytes."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += size(row)
        if buffer_size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is less than `limit`."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and the strings' offsets into that buffer."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an int32 list array from the slices of `values` between consecutive offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.astype(np.int32, copy=False)
    )


def prefix_scan(
    items: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute an inclusive prefix scan with an associative operation, in O(n) work and O(log n) vectorized steps."""
    if len(items) < 2:
        return items
    scanned = np.empty_like(items)
    scanned[0] = items[0]
    scanned[1::2] = prefix_scan(combine(items[:-1:2], items[1::2]), combine)
    scanned[2::2] = combine(scanned[1:-1:2], items[2::2])
    return scanned


class StringCache:
    """Memoize an expensive vectorized string function. The cache is cleared when it exceeds its capacity."""

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], capacity_bytes: int = CACHE_BYTES
    ):
        self._function = func
        self._capacity_bytes = capacity_bytes
        self._strings: list[pa.Array] = []
        self._values: list[pa.Array] = []

    def __call__(self, strings: pa.Array) -> pa.Array:
        if (
            sum(array.nbytes for array in self._strings + self._values)
            > self._capacity_bytes
        ):
            self._strings, self._values = [], []
        num_cached = sum(map(len, self._strings))
        # Dictionary encoding orders values by first appearance, so cached strings keep their indices.
        encoded = pa.concat_arrays([*self._strings, strings]).dictionary_encode()
        values = pa.concat_arrays(
            [*self._values, self._function(encoded.dictionary[num_cached:])]
        )
        self._strings, self._values = [encoded.dictionary], [values]
        return values.take(encoded.indices[num_cached:])
