"""Build the components of a job report: header, summary and the series for four charts."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from buildtally.functions.builds import HAS_SERVER, RUNNABLE
from buildtally.functions.clock import format_report_time
from buildtally.functions.literals import timestamp_literal
from buildtally.operators.frames import top_n_per_group
from buildtally.operators.timeseries import DEFAULT_RANGE_HOURS, ReportRange
from buildtally.schemas import REPORT_TABLES

CHART_SERIES = {
    "status": ("total", "success_pct", "failure_pct"),
    "durations": ("p50", "p90"),
    "agent_failures": ("failure_pct",),
    "agent_durations": ("p90",),
}


def resolve_job_options(settings: DataFrame) -> DataFrame:
    """Return each job's `range_hours` (or the default) with its `has_server` and `runnable` flags."""
    return settings.selectExpr(
        "job",
        f"coalesce(range_hours, {DEFAULT_RANGE_HOURS}) AS range_hours",
        f"{HAS_SERVER} AS has_server",
        f"{RUNNABLE} AS runnable",
    )


def get_longest_range(jobs: DataFrame, as_of: datetime) -> ReportRange:
    """Return a report range that covers the largest `range_hours` in `jobs`."""
    return ReportRange(
        as_of, jobs.selectExpr("coalesce(max(range_hours), 0)").first()[0]
    )


def build_report_headers(jobs: DataFrame, period: ReportRange) -> DataFrame:
    """Return each job's title, bucket width, reporting period and generation time. Day counts in titles round down."""
    range_label = f"IF({period.hourly}, {period.length} || ' hours', ({period.length} div 24) || ' days')"
    return jobs.selectExpr(
        "job",
        f"{period.length} AS range_hours",
        f"IF({period.hourly}, 'hour', 'day') AS width",
        f"job || ' for last ' || {range_label} AS title",
        f"{format_report_time(period.cutoff)} AS range_start",
        f"{format_report_time(timestamp_literal(period.as_of))} AS range_end",
        f"{timestamp_literal(period.as_of)} AS generated_at",
    )


def latest_summary(stats: DataFrame) -> DataFrame:
    """Return the counts and rates for each job's latest bucket."""
    return top_n_per_group(
        stats.selectExpr(*REPORT_TABLES["summary"]), ["job"], "bucket DESC"
    )


def status_series(stats: DataFrame) -> DataFrame:
    """Return chart data for success and failure rates, with the underlying build counts."""
    return stats.selectExpr(*REPORT_TABLES["status"])


def duration_series(stats: DataFrame) -> DataFrame:
    """Return chart data for the p50 and p90 durations of successful builds, in minutes."""
    return stats.selectExpr(
        "job",
        "bucket",
        "success_duration_min_50th AS p50",
        "success_duration_min_90th AS p90",
    )


def agent_failure_series(agent_stats: DataFrame) -> DataFrame:
    """Return chart data for failure rates per agent, with each point labelled by its build count."""
    return agent_stats.selectExpr(
        "job", "agent", "bucket", "failure_pct", "total || ' total jobs' AS label"
    )


def agent_duration_series(agent_stats: DataFrame) -> DataFrame:
    """Return chart data for the p90 duration of successful builds per agent, in minutes."""
    return agent_stats.selectExpr(
        "job", "agent", "bucket", "success_duration_min_90th AS p90"
    )


# Report tables derived from the job-level and agent-level statistics.
DERIVED_TABLES = {
    "job_stats": {
        "summary": latest_summary,
        "status": status_series,
        "durations": duration_series,
    },
    "agent_stats": {
        "agent_failures": agent_failure_series,
        "agent_durations": agent_duration_series,
    },
}


def unpivot_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot chart tables to long format for plotting tools, with one row per series and bucket."""
    return reduce(
        DataFrame.union, (_unpivot_chart(name, chart) for name, chart in charts.items())
    )


def _unpivot_chart(name: str, chart: DataFrame) -> DataFrame:
    agent, label = (
        column if column in REPORT_TABLES[name] else f"string(NULL) AS {column}"
        for column in ("agent", "label")
    )
    stack_args = ", ".join(
        f"'{series}', double({series})" for series in CHART_SERIES[name]
    )
    stacked = chart.selectExpr(
        "*", f"stack({len(CHART_SERIES[name])}, {stack_args}) AS (series, value)"
    )
    return stacked.selectExpr("job", agent, "series", "bucket", "value", label)
