"""Compute and publish reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from buildtally.functions.builds import HAS_AGENT
from buildtally.operators.joins import salted_join
from buildtally.operators.recent import RangeView, range_view
from buildtally.operators.reports import build_report_headers
from buildtally.operators.stats import (
    merge_histogram,
    build_range_histogram,
    compute_range_stats,
)
from buildtally.operators.timeseries import ReportRange
from buildtally.sinks.layout import cluster_by_job, choose_shard_count
from buildtally.sinks.report_store import ReportStore
from buildtally.workspace import checkpoint_with_metrics

_JOB_KEYS = ["job"]
JOB_AGENT_KEYS = ["job", "agent"]


class ReportHistogram(NamedTuple):
    """Histogram `cells` for both job and agent statistics, with the row count (`size`) observed at checkpoint time."""

    cells: DataFrame
    size: int

    @classmethod
    def of(cls, cells: DataFrame) -> "ReportHistogram":
        """Checkpoint a range histogram by job and agent so that it is computed only once."""
        checkpointed, metrics = checkpoint_with_metrics(cells)
        return cls(checkpointed, metrics["rows"])


def publish_reports(
    store: ReportStore,
    builds: DataFrame,
    period: ReportRange,
    jobs: DataFrame | None = None,
) -> None:
    """Overwrite the reports of the distinct `jobs` (default: all jobs with builds). Unknown results are skipped."""
    histogram = build_report_histogram(builds, period, jobs)
    jobs_to_report = (
        histogram.cells.selectExpr("job", *period.columns).distinct()
        if jobs is None
        else jobs
    )
    publish_histogram(store, histogram, period, jobs_to_report)


def publish_view(store: ReportStore, view: RangeView, period: ReportRange) -> None:
    """Overwrite the reports of all jobs in a view keyed by job and agent. Jobs with no builds in range get a header."""
    publish_histogram(
        store, build_report_histogram(view.builds, period), period, view.jobs
    )


def publish_history(
    store: ReportStore,
    history: DataFrame,
    period: ReportRange,
    jobs: DataFrame | None = None,
    counts: str = "true",
) -> None:
    """Like `publish_reports`, but for a history with superseded records. Only the report range is shuffled.

    Builds whose latest record fails the SQL predicate `counts` are excluded.
    """
    view = range_view(history, period.start, JOB_AGENT_KEYS, counts, idle_series=True)
    if jobs is None:
        publish_view(store, view, period)
    else:
        publish_reports(store, view.builds, period, jobs)


def build_report_histogram(
    builds: DataFrame, period: ReportRange, jobs: DataFrame | None = None
) -> ReportHistogram:
    """Build the histogram in one pass. Old builds are pre-aggregated before any shuffle or filtering by `jobs`."""
    cells = build_range_histogram(builds, JOB_AGENT_KEYS, period)
    return ReportHistogram.of(
        cells if jobs is None else filter_histogram_by_jobs(cells, jobs)
    )


def filter_histogram_by_jobs(cells: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the report histogram cells that belong to `jobs`."""
    return salted_join(
        cells, jobs.selectExpr("job"), _JOB_KEYS, "agent, duration_sec", "left_semi"
    )


def publish_histogram(
    store: ReportStore, histogram: ReportHistogram, period: ReportRange, jobs: DataFrame
) -> None:
    """Overwrite the reports of `jobs` with statistics computed from their histogram."""
    job_stats = compute_range_stats(
        merge_histogram(histogram.cells, _JOB_KEYS, period), _JOB_KEYS, period
    )
    agent_stats = cluster_by_job(
        compute_range_stats(histogram.cells.filter(HAS_AGENT), JOB_AGENT_KEYS, period)
    )
    store.publish(
        cluster_by_job(build_report_headers(jobs, period)),
        job_stats,
        agent_stats,
        choose_shard_count(histogram.size),
    )
