"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def subfolder(self, name: str) -> "Folder":
        """Return a handle to a subdirectory."""
        child = copy(self)
        child.path, child._root = f"{self.path}/{name}", self._child(name)
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the URI scheme is not `file`."""
        uri = self._files.makeQualified(self._root).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._root)

    def file_status(self) -> tuple[int, int] | None:
        """Return the modification time (epoch milliseconds) and size, or None if this path is not a regular file."""
        status = self._files.getFileStatus(self._root)
        return (
            (status.getModificationTime(), status.getLen()) if status.isFile() else None
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """List the entry names, fetched from the JVM as a single string to avoid a Py4J call per entry."""
        entries = self._entries()
        if not entries:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        parent = f"{paths[0].getParent().toString()}/"
        return listing[1:-1].removeprefix(parent).split(f",{parent}")

    def modified(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, according to the file system's clock."""
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in self._entries()
        }

    def set_modified(self, name: str, epoch_ms: int) -> None:
        """Set a file's modification time. Object stores ignore this and set it when the file is moved."""
        self._files.setTimes(self._child(name), epoch_ms, -1)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._child(name), False).close()

    def write(self, name: str, content: str) -> None:
        """Atomically write a small text file, failing if it already exists."""
        temp_path = self._child(f"_{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content.encode())
        self._rename(temp_path, self._child(name))

    def read(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def remove_file(self, name: str) -> None:
        """Remove a single file."""
        self._files.delete(self._child(name), False)

    def move(self, name: str, target: str) -> None:
        """Move an entry to a path that does not exist yet."""
        destination = self._new_path(target)
        self._files.mkdirs(destination.getParent())
        self._rename(self._child(name), destination)

    def _rename(self, source, destination) -> None:
        if self._files.exists(destination):
            raise FileExistsError(destination.toString())
        if not self._files.rename(source, destination):
            raise OSError(
                f"cannot move {source.toString()} to {destination.toString()}"
            )

    def _child(self, name: str):
        return self._new_path(self._root, f"./{name}")

    def _entries(self):
        return self._files.listStatus(self._root) if self.exists() else []
