"""Helpers for the cluster's shared working directory, checkpointing and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from buildtally.errors import BuildtallyError

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise BuildtallyError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="buildtally-"))
    return context.getCheckpointDir()


def unique_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/buildtally/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and observe its row count (`rows`) and `aggregates` without an extra Spark job."""
    observation = Observation()
    metric_exprs = (
        F.expr(f"{expr} AS {name}")
        for name, expr in {"rows": "count(*)", **aggregates}.items()
    )
    return checkpoint(frame.observe(observation, *metric_exprs)), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
