"""Approximate queries with stated error bounds, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from buildtally.operators import sketches
from buildtally.sinks.batches import new_version
from buildtally.sinks.layout import save
from buildtally.sources.tables import read_builds
from buildtally.workspace import unique_temp_path


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's duration percentiles over its full history, using bounded memory."""
    return sketches.estimate_duration_percentiles(read_builds(spark, data_dir))


def approx_range_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily duration sketches per job, and estimate weekly and fleet-wide percentiles from them alone."""
    with new_version(
        spark, output_dir or unique_temp_path(spark, "duration-summaries")
    ) as path_for:
        sketch_df = save(
            sketches.duration_summaries(read_builds(spark, data_dir)),
            path_for("duration_summaries"),
        )
    return sketches.estimate_weekly_percentiles(sketch_df)


def approx_distinct_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches per queue, and estimate the number of distinct changes tested from them alone."""
    with new_version(
        spark, output_dir or unique_temp_path(spark, "change-summaries")
    ) as path_for:
        sketch_df = save(
            sketches.change_summaries(read_builds(spark, data_dir)),
            path_for("change_summaries"),
        )
    return sketches.estimate_distinct_changes(sketch_df)
