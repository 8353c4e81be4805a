"""Read landing folders as streams and backfill streaming jobs from tables."""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from buildtally.schemas import INPUT_TABLES, to_ddl
from buildtally.sinks.folders import Folder
from buildtally.sources.arrivals import filter_unseen_rows
from buildtally.sources.tables import read_table
from buildtally.streaming.live_job import LiveJob
from buildtally.workspace import SHUFFLE_PARTITIONS

MIN_BATCHES = 3
ROWS_PER_FILE = 250_000
# Each file is parsed by a single task, and one listing may contain thousands of builds.
BODY_BYTES_PER_FILE = 8 << 20
FILES_PER_CORE = 4


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under a folder recursively, oldest first, using an input table's schema.

    Each micro-batch reads at most `files_per_batch` files (a few per core by default), so a backlog is
    processed incrementally.
    """
    max_files = (
        files_per_batch or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table])).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def backfill(
    job: LiveJob, data_dir: str, *tables: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Run a streaming job over the unprocessed rows of its input tables and return its updated output.

    Table rows are unordered, so they are range-partitioned by arrival ID into the job's landing folder, keeping only
    the columns the job reads. A single query then processes them in at least `min_batches` micro-batches. If the job
    rescans its history, a longer backlog increases the batch size rather than the batch count to avoid quadratic work.
    An interrupted backfill resumes where it stopped.
    """
    spark, streams, total_files = job.spark, [], 0
    num_cores = spark.sparkContext.defaultParallelism
    for table in tables:
        landing = Folder(spark, f"{job.path}/landing/{table}")
        rows = read_table(spark, data_dir, table, spread=False)
        unused_cols = [
            name
            for name in rows.columns[1:]
            if name not in job.reads.get(table, rows.columns)
        ]
        _append_to_landing(
            rows.drop(*unused_cols), landing, f"{job.path}/_sorting", min_batches
        )
        num_files = len(landing.names())
        target_batch_size = max(1, num_files // min_batches)
        files_per_batch = (
            target_batch_size
            if job.revisits_history
            else min(target_batch_size, FILES_PER_CORE * num_cores)
        )
        streams.append(
            read_landing_stream(spark, landing.path, table, files_per_batch).drop(
                *unused_cols
            )
        )
        total_files += num_files
    # Spark never coalesces small state partitions, and each one writes files in every micro-batch.
    job.run_once(
        *streams,
        partitions=min(
            max(num_cores, total_files), int(spark.conf.get(SHUFFLE_PARTITIONS))
        ),
    )
    return job.read()


def _append_to_landing(
    rows: DataFrame, landing: Folder, staging_dir: str, min_files: int
) -> None:
    """Append new rows to the landing folder, with file modification times ordered by arrival ID (the first column)."""
    spark = rows.sparkSession
    arrival_col = rows.columns[0]
    landing.create()
    if landing.names():
        existing_ids = spark.read.schema(f"{arrival_col} bigint").parquet(landing.path)
        rows = filter_unseen_rows(
            rows,
            existing_ids,
            existing_ids.selectExpr(f"max({arrival_col})").first()[0],
        )
    body_bytes_expr = (
        "coalesce(sum(octet_length(body)), 0)" if "body" in rows.columns else "0"
    )
    num_rows, body_bytes = rows.selectExpr("count(*)", body_bytes_expr).first()
    if num_rows:
        num_files = max(
            min_files,
            num_rows // ROWS_PER_FILE,
            min(num_rows, body_bytes // BODY_BYTES_PER_FILE),
        )
        # Round up to a multiple of `min_files`, since a remainder would need an extra micro-batch.
        num_files += -num_files % min_files
        staging = Folder(spark, f"{staging_dir}/{uuid.uuid4().hex}")
        # Salt the partition key so that duplicates of one row can be spread across several files.
        salted_df = rows.selectExpr("*", "spark_partition_id() AS _split")
        partitioned_df = salted_df.repartitionByRange(num_files, arrival_col, "_split")
        partitioned_df.drop("_split").write.parquet(staging.path)
        now_ms = time.time_ns() // 1_000_000
        for offset_ms, name in enumerate(
            sorted(name for name in staging.names() if name.endswith(".parquet"))
        ):
            staging.set_modified(name, now_ms + offset_ms)
            staging.move(name, f"{landing.path}/{name}")
