"""Parquet layouts that support pruning by job or date range.

Partitioning by job would create millions of small files. Instead, jobs share `shard` partitions and files are
sorted by job: a reader scans one shard and uses Parquet statistics to skip the other jobs in it. Adaptive
query execution sizes the files, coalescing small jobs and splitting skewed ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from buildtally.functions.clock import to_date
from buildtally.functions.literals import text
from buildtally.schemas import Schema, to_ddl

# Include this column in the read schema so that `filter_by_job` can prune partitions.
SHARD = {"shard": "int"}
ROWS_PER_SHARD = 2_000_000
SHARD_COUNTS = [1 << bits for bits in range(13)]
_SHARDS_PER_TASK = 4
_BUILDS_PER_BLOCK = 10_000


def choose_shard_count(row_count: int) -> int:
    """Return a suitable shard count for a table with `row_count` rows."""
    return next(
        (count for count in SHARD_COUNTS if count * ROWS_PER_SHARD >= row_count),
        SHARD_COUNTS[-1],
    )


def shard_of(job: str, shards: int) -> str:
    """Return a SQL expression for a job's shard. The n shards are numbered n to 2n - 1, so readers need not know n."""
    if shards not in SHARD_COUNTS:
        raise ValueError(f"shards must be one of {SHARD_COUNTS}")
    return f"{shards} + pmod(hash({job}), {shards})"


def cluster_by_job(frame: DataFrame) -> DataFrame:
    """Cluster rows by job into evenly sized partitions, splitting large jobs by build number."""
    if "number" not in frame.columns:
        return frame.hint("rebalance", "job")
    # Nulls do not affect the hash, so the shuffle partitions of small jobs stay aligned with their shards.
    bucketed_df = frame.selectExpr(
        "*", f"nullif(number div {_BUILDS_PER_BLOCK}, 0) AS _part"
    )
    return bucketed_df.hint("rebalance", "job", "_part").drop("_part")


def write_by_job(
    frame: DataFrame,
    path: str,
    sort_columns: list[str],
    shards: int = 1,
    clustered: bool = False,
    under: str | None = None,
) -> None:
    """Write a new table clustered by job and sorted by `sort_columns` within each job.

    Input that is already `clustered` by job is not shuffled again, unless there are so many shards that
    every task would write a small file to each. `under` adds a top-level partition column, with one table per value.
    """
    partition_columns = [under, "shard"] if under else ["shard"]
    sharded_df = frame.selectExpr("*", f"{shard_of('job', shards)} AS shard")
    if shards > _SHARDS_PER_TASK:
        sharded_df = sharded_df.hint("rebalance", *partition_columns)
    elif not clustered:
        sharded_df = cluster_by_job(sharded_df)
    sharded_df.sortWithinPartitions(
        *map(expr, [*partition_columns, "job", *sort_columns])
    ).write.parquet(path, partitionBy=partition_columns)


def write_in_shards(frame: DataFrame, path: str, shards: int) -> None:
    """Write rows read from a table with the same shard count. They are already clustered, so no shuffle is needed."""
    frame.selectExpr("*", f"{shard_of('job', shards)} AS shard").write.parquet(
        path, partitionBy="shard"
    )


def write_by_day(records: DataFrame, path: str) -> None:
    """Write a new table of builds partitioned by start `day` and sorted by job."""
    clustered_df = records.selectExpr("*", f"{to_date('start_time')} AS day").hint(
        "rebalance", "day"
    )
    clustered_df.sortWithinPartitions("day", "job", "number").write.parquet(
        path, partitionBy="day"
    )


def filter_by_job(frame: DataFrame, job: str | None) -> DataFrame:
    """Filter a table written by this module to one job, pruning the other shards. None keeps all jobs."""
    if job is None:
        return frame
    if "shard" in frame.columns:
        frame = frame.filter(
            f"shard IN ({', '.join(shard_of(text(job), count) for count in SHARD_COUNTS)})"
        )
    return frame.filter(f"job = {text(job)}")


def read_by_job(
    spark: SparkSession, path: str, schema: Schema, job: str | None = None
) -> DataFrame:
    """Read a table written by `write_by_job`, optionally filtered to one job."""
    return filter_by_job(
        spark.read.schema(to_ddl(schema)).parquet(path), job
    ).selectExpr(*schema)


def save_by_job(
    frame: DataFrame, path: str, sort_columns: list[str], clustered: bool = False
) -> DataFrame:
    """Write a single-shard table with `write_by_job` and read it back."""
    write_by_job(frame, path, sort_columns, clustered=clustered)
    return read_by_job(frame.sparkSession, path, dict(frame.dtypes))


def save(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table without repartitioning and read it back."""
    frame.write.partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
