"""Scheduled pipeline for all jobs: validate options, collect and append builds, compute statistics, publish reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.jobs.collector import Collector
from buildtally.jobs.intake import open_fleet
from buildtally.jobs.publish import (
    ReportHistogram,
    filter_histogram_by_jobs,
    publish_histogram,
)
from buildtally.jobs.tally import SERIES_KEYS, HourlyHistogram, compute_hourly_histogram
from buildtally.operators.frames import with_columns, summarize, sum_exprs
from buildtally.operators.joins import salted_join
from buildtally.operators.records import GATED_BUILDS, RecordRules
from buildtally.operators.reports import resolve_job_options, get_longest_range
from buildtally.operators.stats import (
    HISTOGRAM_COUNTS,
    as_histogram,
    rebucket_histogram,
)
from buildtally.operators.timeseries import ReportRange
from buildtally.sinks.batches import new_version
from buildtally.sinks.layout import save
from buildtally.sinks.report_store import ReportStore
from buildtally.sources.tables import read_table
from buildtally.workspace import run_concurrently

_COUNT_COLUMNS = [*HISTOGRAM_COUNTS, "added"]


def refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    rules: RecordRules = GATED_BUILDS,
    job: str | None = None,
    mixed: bool = False,
) -> DataFrame:
    """Refresh every job in `job_settings`, or only `job`, and return one row per job with its `status`.

    Maintains `history`, `tally`, `reports` and `runs` under `output_dir`. Per-job failures are returned as a status
    rather than raised: the job keeps its previous report and the others continue. The history is locked from the
    first read to the last write, and reruns and restarts never store duplicate builds. Set `mixed` if the input has
    both response formats and both history formats.

    After the first run, only newly arrived data is decoded. The index and the hourly histogram are used instead of
    the stored records, which are reread only if the histories in the input folder change.
    """
    options = resolve_job_options(read_table(spark, input_dir, "job_settings", job))
    period = ReportRange(as_of, hours=None)
    history, corrupt_jobs = open_fleet(spark, input_dir, f"{output_dir}/history", mixed)
    jobs = options.join(with_columns(corrupt_jobs, damaged="true"), "job", "left")
    eligible_jobs = jobs.filter("runnable AND damaged IS NULL").selectExpr(
        "job", "range_hours"
    )

    def get_hourly_histogram() -> DataFrame:
        """Return the histogram of stored builds. Single-job runs bypass the persisted one, which covers all jobs."""
        since = get_longest_range(options.filter("runnable"), as_of).start
        if job is None:
            return HourlyHistogram(spark, f"{output_dir}/tally").catch_up(
                snapshot, since
            )
        return compute_hourly_histogram(snapshot.builds(job), since)

    with history.folder.exclusive(), new_version(
        spark, f"{output_dir}/runs"
    ) as table_path:
        snapshot = history.as_it_is()
        collector = Collector(history, rules, mixed)
        collected, hourly_cells = run_concurrently(
            spark,
            lambda: collector.run(input_dir, as_of.date(), eligible_jobs, job),
            get_hourly_histogram,
        )
        cells = with_columns(hourly_cells, added="0L").union(
            with_columns(as_histogram(collected.added, SERIES_KEYS), added="builds")
        )
        cells_with_range = salted_join(
            cells, eligible_jobs, ["job"], "agent, duration_sec"
        )
        histogram = ReportHistogram.of(
            rebucket_histogram(
                cells_with_range,
                [*SERIES_KEYS, *period.columns],
                period.width,
                period.cutoff,
                _COUNT_COLUMNS,
            )
        )
        statuses = save(
            _compute_job_statuses(jobs, collected.listed_jobs, histogram.cells, period),
            table_path("outcomes"),
        )
        jobs_to_report = statuses.filter("status = 'reported'").selectExpr(
            "job", "range_hours"
        )
        histogram = histogram._replace(
            cells=filter_histogram_by_jobs(histogram.cells, jobs_to_report)
        )
        publish_histogram(
            ReportStore(spark, f"{output_dir}/reports"),
            histogram,
            period,
            jobs_to_report,
        )
    return statuses.drop("range_hours")


def _compute_job_statuses(
    jobs: DataFrame, listed_jobs: DataFrame, cells: DataFrame, period: ReportRange
) -> DataFrame:
    counts = summarize(
        summarize(cells, ["job", "bucket"], **sum_exprs(*_COUNT_COLUMNS)),
        ["job"],
        **sum_exprs("builds", "added"),
        known="sum(success + failure + aborted)",
        last_bucket="max(bucket)",
        success="max_by(success, bucket)",
        failure="max_by(failure, bucket)",
    )
    skip_reason_expr = """CASE
        WHEN NOT runnable THEN 'bad_options'
        WHEN damaged THEN 'damaged'
        WHEN listed IS NULL THEN 'no_listing' END"""
    status_expr = f"""CASE
        WHEN obstacle IS NOT NULL THEN obstacle
        WHEN known < builds THEN 'unknown_result'
        WHEN last_bucket > {period.cutoff} THEN 'reported'
        ELSE 'empty' END"""
    enriched_jobs = jobs.join(
        with_columns(listed_jobs, listed="true"), "job", "left"
    ).join(counts, "job", "left")
    return with_columns(
        with_columns(enriched_jobs, obstacle=skip_reason_expr), status=status_expr
    ).selectExpr(
        "job",
        "range_hours",
        "status",
        "IF(obstacle IS NULL, coalesce(builds - added, 0), NULL) AS stored",
        "IF(obstacle IS NULL, coalesce(added, 0), NULL) AS added",
        *(
            f"IF(status = 'reported', {name}, NULL) AS {name}"
            for name in ("last_bucket", "success", "failure")
        ),
    )
