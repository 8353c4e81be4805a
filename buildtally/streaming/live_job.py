"""Base class for streaming jobs, providing an output folder, a checkpoint and two trigger modes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from buildtally.workspace import SHUFFLE_PARTITIONS

REFRESH_INTERVAL = "5 minutes"

_settings_lock = threading.Lock()


class LiveJob(ABC):
    """A streaming job that maintains tables under `path`.

    After a restart, Spark replays the unfinished micro-batch. Every `apply` implementation is idempotent,
    which gives exactly-once results however often the job is restarted.
    """

    # Spark settings that apply only to this job's streaming query.
    settings: Mapping[str, str] = {}
    # Columns that `transform` reads, by input table. Unlisted tables are read with all their columns.
    reads: Mapping[str, Collection[str]] = {}
    # Whether a large micro-batch rescans all data from earlier batches. If so, a backlog should use few batches.
    revisits_history = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of new or changed rows."""

    @abstractmethod
    def apply(self, rows: DataFrame, epoch: int) -> None:
        """Update the job's tables with one micro-batch of transformed rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = REFRESH_INTERVAL,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`. With `every=None`, process the available data and stop.

        `partitions` sets the number of state partitions and defaults to the shuffle partition count.
        It cannot be changed after the first start.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        partition_settings = {SHUFFLE_PARTITIONS: str(partitions)} if partitions else {}
        with _override_settings(self.spark, {**self.settings, **partition_settings}):
            return writer.start(checkpointLocation=f"{self.path}/_stream")

    def run_once(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(*streams, every=None, partitions=partitions).awaitTermination()


@contextmanager
def _override_settings(
    spark: SparkSession, changed: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them at startup, so they can then be restored."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in changed}
        try:
            for name, value in changed.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
