"""An exclusive writer lock for a shared directory."""

import logging
import os
import random
import socket
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from buildtally.errors import FolderBusyError
from buildtally.sinks.folders import Folder

log = logging.getLogger(__name__)

LIFETIME_SEC, PATIENCE_SEC = 3600, 150
_MAX_BACKOFF_SEC = 10


@contextmanager
def writer_lock(
    folder: Folder, lifetime: float = LIFETIME_SEC, patience: float = PATIENCE_SEC
) -> Iterator[None]:
    """Hold an exclusive lock on `folder`, waiting up to `patience` seconds to acquire it.

    Each writer creates its own lock file, then checks for others; if two race, at least one detects the conflict
    and backs off. A killed run's stale lock is ignored immediately on the same host, and after `lifetime` elsewhere.
    """
    lock_dir = folder.subfolder("_writers")
    lock_name = f"{uuid.uuid4().hex}.{os.getpid()}.{socket.gethostname()}"
    deadline = time.monotonic() + patience
    backoff = 0.5
    while True:
        lock_dir.touch(lock_name)
        try:
            lock_mtimes = lock_dir.modified()
            now = lock_mtimes.pop(lock_name)
            if all(
                now - mtime >= lifetime or _has_writer_exited(name)
                for name, mtime in lock_mtimes.items()
            ):
                yield
                return
        finally:
            lock_dir.remove_file(lock_name)
        if time.monotonic() >= deadline:
            raise FolderBusyError(f"another run holds the lock in {lock_dir.path}")
        log.info("waiting for the lock in %s", lock_dir.path)
        time.sleep(random.uniform(0, backoff))
        backoff = min(2 * backoff, _MAX_BACKOFF_SEC)


def _has_writer_exited(lock_name: str) -> bool:
    pid, _, hostname = lock_name.partition(".")[2].partition(".")
    return (
        hostname == socket.gethostname()
        and os.path.exists("/proc/self")
        and not os.path.exists(f"/proc/{pid}")
    )
