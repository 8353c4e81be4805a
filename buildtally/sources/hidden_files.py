"""A data source for history files that Spark's built-in readers cannot open.

The built-in readers skip file names that start with an underscore or a dot and fail on names containing a colon,
but job names are arbitrary. Executors read these files through PyArrow instead. Large files are divided into
splits, and small files are packed into shared partitions.
"""

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

HIDDEN_NAME = "^[_.]|:"
SPLIT_BYTES = 32 << 20

_FILES_PER_TASK = 256
_LOOK_AHEAD_BYTES = 1 << 16

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_hidden_history(name: str) -> bool:
    """Return whether `name` is a history file that only this data source can read."""
    return name.endswith(".json") and re.search(HIDDEN_NAME, name) is not None


def read_hidden_files(spark: SparkSession, folder_uri: str) -> DataFrame:
    """Read a folder's hidden `<job>.json` files with the `history_lines` schema."""
    spark.dataSource.register(HiddenFilesDataSource)
    lines = (
        spark.read.format(HiddenFilesDataSource.name())
        .options(folder=folder_uri, split_bytes=SPLIT_BYTES)
        .load()
    )
    return lines.selectExpr("line_id", "file_name", "string(line) AS line")


def compute_hidden_files_digest(folder_uri: str) -> int:
    """Hash the path, size and modification time of a folder's hidden files to detect changes without opening them."""
    file_stats = sorted(
        (file.path, file.size, file.mtime_ns) for file in _list_hidden_files(folder_uri)
    )
    return int.from_bytes(sha256(repr(file_stats).encode()).digest()[:8], signed=True)


class HiddenFilesDataSource(DataSource):
    """Data source that reads the lines of hidden files as bytes.

    `line_id` is the split's byte offset plus the line's index in the split, so it increases within each file.
    """

    @classmethod
    def name(cls) -> str:
        return "buildtally_hidden_files"

    def schema(self) -> str:
        return "line_id bigint, file_name string, line binary"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _HiddenFilesReader(
            self.options["folder"].replace("s3a://", "s3://", 1),
            int(self.options["split_bytes"]),
        )


class _FileSplit(NamedTuple):
    """A byte range of a file. A line belongs to the split in which it starts."""

    path: str
    start: int
    stop: int


class _HiddenFilesReader(DataSourceReader):
    def __init__(self, folder_uri: str, split_bytes: int):
        self._folder_uri = folder_uri
        self._split_bytes = split_bytes

    def partitions(self) -> list[InputPartition]:
        split_groups, group_bytes = [[]], 0
        for file in _list_hidden_files(self._folder_uri):
            for start in range(0, file.size, self._split_bytes):
                split = _FileSplit(
                    file.path, start, min(start + self._split_bytes, file.size)
                )
                if (
                    group_bytes >= self._split_bytes
                    or len(split_groups[-1]) == _FILES_PER_TASK
                ):
                    split_groups.append([])
                    group_bytes = 0
                split_groups[-1].append(split)
                group_bytes += split.stop - split.start
        return [InputPartition(splits) for splits in split_groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = FileSystem.from_uri(self._folder_uri)
        for split in partition.value:
            with filesystem.open_input_file(split.path) as file:
                start, end = _find_next_line_start(
                    file, split.start
                ), _find_next_line_start(file, split.stop)
                content = file.read_at(end - start, start)
            if lines := content.removeprefix(b"" if start else BOM_UTF8).splitlines():
                yield pa.record_batch(
                    {
                        "line_id": start + np.arange(len(lines)),
                        "file_name": pa.repeat(
                            split.path.rpartition("/")[2], len(lines)
                        ),
                        "line": pa.array(lines, pa.binary()),
                    }
                )


def _list_hidden_files(folder_uri: str) -> Iterator[FileInfo]:
    filesystem, folder = FileSystem.from_uri(folder_uri)
    entries = filesystem.get_file_info(FileSelector(folder))
    return (
        file for file in entries if file.is_file and is_hidden_history(file.base_name)
    )


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the offset of the first line starting at or after `offset`, or the file size if there is none."""
    while 0 < offset < file.size():
        chunk = file.read_at(_LOOK_AHEAD_BYTES, offset - 1)
        if b"\n" in chunk:
            return offset + chunk.index(b"\n")
        offset += len(chunk)
    return min(offset, file.size())
