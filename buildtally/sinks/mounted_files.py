"""Read and write large numbers of small text files in a directory mounted on every executor.

On such mounts, Spark's writer may spawn a process per file and directory to set permissions, and its reader collects
all file names centrally and then runs a task for every few files. Here, each task writes and reads back its own files.
"""

import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from buildtally.workspace import checkpoint

_BYTES_AT_ONCE = 4 << 20
_BYTES_PER_CHECKSUM = 512


def write_lines(lines: DataFrame, root: str) -> DataFrame:
    """Write each `line` to a file in its `folder` under `root`, and return each file's relative `path`.

    A folder's lines must be contiguous within a partition. Files are named after the partition ID and
    renamed into place only once complete, so task retries do not duplicate lines.
    """

    def iter_folder_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in filter(len, batches):
            folder_runs = pc.run_end_encode(batch["folder"])
            grouped_lines = pa.ListArray.from_arrays(
                [0, *folder_runs.run_ends.to_pylist()], batch["line"].cast(pa.string())
            )
            yield from zip(
                folder_runs.values.to_pylist(),
                (chunk.as_buffer() for chunk in pc.binary_join(grouped_lines, "\n")),
            )

    def compute_checksums(path: Path) -> bytes:
        """Return the contents of the `.crc` sidecar file that Spark's readers use to detect corruption."""
        with path.open("rb") as file:
            checksums = map(
                zlib.crc32, iter(lambda: file.read(_BYTES_PER_CHECKSUM), b"")
            )
            return b"crc\0" + b"".join(
                value.to_bytes(4) for value in (_BYTES_PER_CHECKSUM, *checksums)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.txt"
        temp_name = f"_{uuid.uuid4().hex}"
        paths = []
        for folder, chunks in groupby(iter_folder_chunks(batches), itemgetter(0)):
            temp_path = Path(root, folder, temp_name)
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("xb") as file:
                for _, chunk in chunks:
                    file.writelines((chunk, b"\n"))
            temp_path.with_name(f".{file_name}.crc").write_bytes(
                compute_checksums(temp_path)
            )
            temp_path.replace(temp_path.with_name(file_name))
            paths.append(f"{folder}/{file_name}")
        yield pa.record_batch({"path": pa.array(paths, pa.string())})

    return checkpoint(
        lines.select("folder", "line").mapInArrow(write_partition, "path string")
    )


def read_lines(files: DataFrame, root: str) -> DataFrame:
    """Read files written by `write_lines` as one row per `line`, keeping all input columns except `path`."""

    def read_chunks(paths: list[str]) -> Iterator[tuple[list[int], list[bytes]]]:
        """Yield a few megabytes of complete lines at a time, as parallel lists of file indices and chunks."""
        file_indices, chunks, size = [], [], 0
        for file_index, path in enumerate(paths):
            with Path(root, path).open("rb") as file:
                while chunk := file.read(_BYTES_AT_ONCE) + file.readline():
                    file_indices.append(file_index)
                    chunks.append(chunk.removesuffix(b"\n"))
                    if (size := size + len(chunk)) >= _BYTES_AT_ONCE:
                        yield file_indices, chunks
                        file_indices, chunks, size = [], [], 0
        if file_indices:
            yield file_indices, chunks

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_indices, chunks in read_chunks(batch["path"].to_pylist()):
                lines = pc.split_pattern(pa.array(chunks, pa.string()), "\n")
                file_metadata = (
                    batch.drop_columns("path")
                    .take(file_indices)
                    .take(lines.value_parent_indices())
                )
                yield file_metadata.append_column(
                    "line", lines.flatten().cast(batch["path"].type)
                )

    return files.mapInArrow(
        read_partition, files.selectExpr("* EXCEPT (path)", "path AS line").schema
    )
