"""Spark session configuration for long-running collection jobs."""

from pyspark.sql import SparkSession

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SETTINGS = {
    # Joins and writes rely on adaptive query execution to split partitions that are still skewed after salting.
    "spark.sql.adaptive.enabled": "true",
    # Clean up intermediate checkpoints so they do not accumulate when a job runs every few minutes.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep one state row per build, which outgrows the JVM heap.
    **ROCKSDB_STATE_SETTINGS,
    "spark.ui.enabled": "false",
}


def get_or_create_session() -> SparkSession:
    """Return the active session or create one. The master and resource settings come from `spark-submit`."""
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName("buildtally").config(map=SETTINGS).getOrCreate()
    )
