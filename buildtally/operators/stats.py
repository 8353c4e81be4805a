"""Outcome rates and duration statistics per time bucket.

All metrics are computed from a *duration histogram*: build counts by outcome per series, bucket and
duration. It is built with map-side aggregation and rolls up exactly from agent level to job level.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import percent
from buildtally.functions.builds import (
    ABORTED,
    FAILED,
    HAS_AGENT,
    KNOWN_RESULT,
    SUCCEEDED,
)
from buildtally.functions.clock import DAY, bucket_start
from buildtally.operators.frames import with_columns, summarize, sum_exprs
from buildtally.operators.history import require_known_results
from buildtally.operators.percentiles import percentile, rank_histogram
from buildtally.operators.timeseries import (
    ReportRange,
    fill_gaps,
    report_range,
    round_metrics,
    with_time_bucket,
    fill_null_metrics,
)

OUTCOMES = {"success": SUCCEEDED, "failure": FAILED, "aborted": ABORTED}
COUNT_OUTCOMES = {
    name: f"count_if({condition})" for name, condition in OUTCOMES.items()
}
HISTOGRAM_COUNTS = ["builds", *OUTCOMES]
HAS_BUILDS = "success + failure + aborted > 0"

# Aggregates over a duration histogram. Aborted builds count towards durations but not towards rates.
_COUNTS = sum_exprs(*OUTCOMES)
_RATES = {
    "total": "sum(success + failure)",
    "success_pct": percent("sum(success)", "sum(success + failure)"),
    "failure_pct": percent("sum(failure)", "sum(success + failure)"),
}
_DURATIONS = {
    "duration_sec_min": "min(duration_sec)",
    "duration_sec_max": "max(duration_sec)",
    "duration_sec_avg": "sum(double(duration_sec) * (success + failure + aborted)) / sum(success + failure + aborted)",
}
_SUCCESS_MEAN = {
    "success_duration_min_avg": "try_divide(sum(double(duration_sec) * success), sum(success)) / 60"
}
_SUCCESS_PERCENTILES = {
    "success_duration_min_90th": f"{percentile('duration_sec', 90)} / 60",
    "success_duration_min_50th": f"{percentile('duration_sec', 50)} / 60",
}
_ALL_METRICS = {
    **_COUNTS,
    **_RATES,
    **_DURATIONS,
    **_SUCCESS_MEAN,
    **_SUCCESS_PERCENTILES,
}


def with_outcome_flags(builds: DataFrame) -> DataFrame:
    """Add the boolean columns `success`, `failure` and `aborted`. An unknown result sets none of them."""
    return with_columns(builds, **OUTCOMES)


def filter_reportable_builds(builds: DataFrame, strict: bool = False) -> DataFrame:
    """Return builds with a known result. With `strict`, raise on unknown results instead of dropping them."""
    if strict:
        require_known_results(builds)
    return builds.filter(KNOWN_RESULT)


def prepare_analysis_frame(builds: DataFrame, strict: bool = False) -> DataFrame:
    """Return reportable builds with their outcome flags and only the columns needed for statistics."""
    flagged = with_outcome_flags(filter_reportable_builds(builds, strict))
    return flagged.selectExpr(
        "job", "number", "start_time", "result", *OUTCOMES, "duration_sec", "agent"
    )


def filter_successful_builds(builds: DataFrame) -> DataFrame:
    """Return successful builds. Only their durations are representative of a job's run time."""
    return builds.filter(SUCCEEDED)


def get_distinct_agents(builds: DataFrame) -> DataFrame:
    """Return the distinct agents that each job has run on."""
    return builds.filter(HAS_AGENT).selectExpr("job", "agent").distinct()


def as_histogram(builds: DataFrame, keys: list[str], weight: str = "1L") -> DataFrame:
    """Convert each build to a histogram row at its start time with count `weight`. A negative weight retracts it."""
    count_exprs = (
        f"IF({condition}, {weight}, 0L) AS {name}"
        for name, condition in OUTCOMES.items()
    )
    return builds.selectExpr(
        *keys,
        "start_time AS bucket",
        "duration_sec",
        f"{weight} AS builds",
        *count_exprs,
    )


def rebucket_histogram(
    histogram: DataFrame,
    keys: list[str],
    width: int | str,
    cutoff: str,
    count_columns: list[str] = HISTOGRAM_COUNTS,
) -> DataFrame:
    """Aggregate into buckets of `width` seconds, collapsing those starting at or before `cutoff` to one row per series.

    Older builds only indicate that a series began earlier, so shuffle size scales with the range, not the full history.
    """
    rebucketed = with_columns(
        with_columns(histogram, bucket=bucket_start("bucket", width)),
        bucket=f"greatest(bucket, {bucket_start(cutoff, width)})",
        duration_sec=f"IF(bucket > {cutoff}, duration_sec, 0)",
    )
    return summarize(
        rebucketed, [*keys, "bucket", "duration_sec"], **sum_exprs(*count_columns)
    )


def compute_histogram_stats(
    histogram: DataFrame, keys: list[str], **extra_aggs: str
) -> DataFrame:
    """Compute all metrics per bucket, rounded and null-filled, plus `extra_aggs`. Rows without builds affect no metric."""
    masked = with_columns(
        histogram, duration_sec=f"IF({HAS_BUILDS}, duration_sec, NULL)"
    )
    return fill_null_metrics(
        round_metrics(
            _aggregate_histogram(masked, keys, {**_ALL_METRICS, **extra_aggs})
        )
    )


def _build_histogram(bucketed: DataFrame, keys: list[str]) -> DataFrame:
    return summarize(
        bucketed, [*keys, "bucket", "duration_sec"], builds="count(*)", **COUNT_OUTCOMES
    )


def _aggregate_histogram(
    histogram: DataFrame, keys: list[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Aggregate a histogram per bucket. Spark prunes the ranking when no percentile is requested."""
    bucket_keys = [*keys, "bucket"]
    return summarize(
        rank_histogram(histogram, bucket_keys, "duration_sec", "success"),
        bucket_keys,
        **metrics,
    )


def _aggregate_by_bucket(
    builds: DataFrame, keys: list[str], width: int, metrics: Mapping[str, str]
) -> DataFrame:
    return _aggregate_histogram(
        _build_histogram(
            with_time_bucket(filter_reportable_builds(builds), width), keys
        ),
        keys,
        metrics,
    )


def count_outcomes(builds: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Count successful, failed and aborted builds per bucket."""
    return summarize(
        with_time_bucket(filter_reportable_builds(builds), width),
        [*keys, "bucket"],
        **COUNT_OUTCOMES,
    )


def compute_outcome_rates(builds: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Compute outcome counts, their `total` excluding aborts, and unrounded success and failure percentages per bucket."""
    return summarize(
        count_outcomes(builds, keys, width), [*keys, "bucket"], **_COUNTS, **_RATES
    )


def compute_duration_stats(builds: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Compute the min, max and mean duration in seconds per bucket, across all three outcomes."""
    return _aggregate_by_bucket(builds, keys, width, _DURATIONS)


def compute_success_duration_avg(
    builds: DataFrame, keys: list[str], width: int
) -> DataFrame:
    """Compute the mean duration of successful builds in minutes, omitting buckets with no successes."""
    return _aggregate_by_bucket(
        filter_successful_builds(builds), keys, width, _SUCCESS_MEAN
    )


def compute_success_duration_percentiles(
    builds: DataFrame, keys: list[str], width: int
) -> DataFrame:
    """Compute exact p90 and p50 durations of successful builds in minutes, omitting buckets with no successes."""
    return _aggregate_by_bucket(
        filter_successful_builds(builds), keys, width, _SUCCESS_PERCENTILES
    )


def align_success_metrics(
    stats: DataFrame, success_stats: DataFrame, keys: list[str]
) -> DataFrame:
    """Left join success-only metrics onto the metrics for all builds. Buckets without a success get nulls."""
    return stats.join(success_stats, [*keys, "bucket"], "left")


def compute_bucket_metrics(builds: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Compute all metrics for each non-empty bucket, unrounded and null where undefined."""
    return _aggregate_by_bucket(builds, keys, width, _ALL_METRICS)


def compute_bucket_stats(
    builds: DataFrame, keys: list[str], width: int = DAY
) -> DataFrame:
    """Compute all metrics for each non-empty bucket, rounded and null-filled for reporting."""
    return fill_null_metrics(round_metrics(compute_bucket_metrics(builds, keys, width)))


def find_affected_buckets(
    changes: DataFrame, keys: list[str], width: int = DAY
) -> DataFrame:
    """Return buckets where builds were added (`change` = 1) or removed (-1), with the net change in `gained`."""
    return summarize(
        with_time_bucket(filter_reportable_builds(changes), width),
        [*keys, "bucket"],
        gained="sum(change)",
    )


def compute_affected_bucket_stats(
    builds: DataFrame, affected_buckets: DataFrame, keys: list[str], width: int = DAY
) -> DataFrame:
    """Compute statistics for the affected buckets. `action` is 'update' if a bucket already had builds, else 'insert'.

    A bucket whose builds were all removed gets zeros.
    """
    bucket_keys = [*keys, "bucket"]
    action = "IF(success + failure + aborted > gained, 'update', 'insert') AS action"
    stats = fill_null_metrics(
        affected_buckets.join(
            compute_bucket_stats(builds, keys, width), bucket_keys, "left"
        )
    )
    return stats.selectExpr(*bucket_keys, action, *_ALL_METRICS)


def build_range_histogram(
    builds: DataFrame, keys: list[str], period: ReportRange
) -> DataFrame:
    """Build the duration histogram for a report range. The `builds` column counts all builds, regardless of result."""
    series_keys = [*keys, *period.columns]
    return rebucket_histogram(
        as_histogram(builds, series_keys), series_keys, period.width, period.cutoff
    )


def merge_histogram(
    histogram: DataFrame, keys: list[str], period: ReportRange
) -> DataFrame:
    """Roll up a range histogram to a subset of its keys."""
    histogram_keys = [*keys, *period.columns, "bucket", "duration_sec"]
    return summarize(histogram, histogram_keys, **sum_exprs(*HISTOGRAM_COUNTS))


def compute_range_stats(
    histogram: DataFrame, keys: list[str], period: ReportRange
) -> DataFrame:
    """Compute report rows from a range histogram, one per in-range bucket from a series' first-ever build to its last."""
    series_keys = [*keys, *period.columns]
    bucket_metrics = _aggregate_histogram(
        histogram.filter(HAS_BUILDS), series_keys, _ALL_METRICS
    )
    filled = fill_gaps(round_metrics(bucket_metrics), series_keys, period.width)
    return fill_null_metrics(report_range(filled, period).drop(*period.columns))


def overall_stats(
    builds: DataFrame, period: ReportRange, strict: bool = False
) -> DataFrame:
    """Compute the main report: all metrics per job and bucket, including empty buckets."""
    keys = ["job"]
    return compute_range_stats(
        build_range_histogram(filter_reportable_builds(builds, strict), keys, period),
        keys,
        period,
    )


def agent_stats(
    builds: DataFrame, period: ReportRange, strict: bool = False
) -> DataFrame:
    """Compute the main report per job and agent, with each pair covering its own time span."""
    keys = ["job", "agent"]
    builds_with_agent = filter_reportable_builds(builds, strict).filter(HAS_AGENT)
    return compute_range_stats(
        build_range_histogram(builds_with_agent, keys, period), keys, period
    )
