"""Storage for published reports, with per-job overwrites."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buildtally.operators.frames import summarize
from buildtally.operators.joins import salted_join
from buildtally.operators.reports import DERIVED_TABLES
from buildtally.schemas import REPORT_TABLES
from buildtally.sinks.batches import BatchFolder
from buildtally.sinks.layout import (
    SHARD,
    cluster_by_job,
    filter_by_job,
    choose_shard_count,
    write_by_job,
    write_in_shards,
)
from buildtally.workspace import run_concurrently


class ReportStore:
    """Report tables in which each job's current report comes from the latest batch with a header for that job.

    Publishing therefore does not affect other jobs, and an empty report supersedes the previous one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = BatchFolder(spark, path)

    def read(self, *tables: str, job: str | None = None) -> dict[str, DataFrame]:
        """Read the named tables (default: all) from one snapshot, never mixing a job's old and new reports."""
        batches = self.folder.batches("header")
        return {
            name: self._current(name, batches, job) for name in tables or REPORT_TABLES
        }

    def table(self, name: str, job: str | None = None) -> DataFrame:
        """Read one table of the current reports."""
        return self.read(name, job=job)[name]

    def publish(
        self,
        header: DataFrame,
        job_stats: DataFrame,
        agent_stats: DataFrame,
        shards: int = 1,
        whole: bool = False,
    ) -> None:
        """Atomically overwrite the reports for the jobs in `header`, or the entire store if `whole` is set.

        Inputs must be clustered by job. Each is computed once, when it is written. The summary and
        charts are then derived from the written statistics.
        """
        spark = self.folder.spark

        def write_table(name: str, df: DataFrame) -> None:
            write_by_job(
                df,
                get_output_path(name),
                get_sort_columns(name),
                shards,
                clustered=True,
            )
            if name in DERIVED_TABLES:
                written_df = self._published(name, [batch.number], None)
                derived_tables = DERIVED_TABLES[name].items()
                run_concurrently(
                    spark,
                    *(
                        partial(
                            write_in_shards,
                            derive(written_df),
                            get_output_path(table),
                            shards,
                        )
                        for table, derive in derived_tables
                    )
                )

        tables = {"agent_stats": agent_stats, "job_stats": job_stats, "header": header}
        with self.folder.batch() as batch:
            get_output_path = batch.replace if whole else batch.extend
            run_concurrently(
                spark, *(partial(write_table, name, df) for name, df in tables.items())
            )

    def compact(self) -> None:
        """Compact the current reports into a single batch, so readers no longer see superseded ones."""
        with self.folder.exclusive():
            tables = self.read("header", "job_stats", "agent_stats")
            self.publish(
                *map(cluster_by_job, tables.values()),
                choose_shard_count(tables["agent_stats"].count()),
                whole=True
            )

    def _current(self, name: str, batches: list[int], job: str | None) -> DataFrame:
        df = self._published(name, batches, job)
        if len(batches) > 1:
            latest_batches_df = summarize(
                self._published("header", batches, job), ["job"], batch="max(batch)"
            )
            df = salted_join(
                df,
                latest_batches_df,
                ["job", "batch"],
                ", ".join(["job", *get_sort_columns(name)]),
            )
        return df.selectExpr(*REPORT_TABLES[name])

    def _published(self, name: str, batches: list[int], job: str | None) -> DataFrame:
        return filter_by_job(
            self.folder.read(
                name, {**REPORT_TABLES[name], "batch": "bigint", **SHARD}, batches
            ),
            job,
        )


def get_sort_columns(table: str) -> list[str]:
    """Return the columns that sort a report table's rows within each job."""
    return [column for column in ("agent", "bucket") if column in REPORT_TABLES[table]]
