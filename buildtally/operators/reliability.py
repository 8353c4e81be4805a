"""Job reliability metrics: rollups, rankings and trends."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import exact_percent, floor_div
from buildtally.functions.builds import (
    SUCCEEDED_OR_FAILED,
    FAILED,
    KNOWN_RESULT,
    SUCCEEDED,
)
from buildtally.functions.clock import DAY, to_date, from_seconds, bucket_index
from buildtally.operators.frames import (
    ROWS_THROUGH_CURRENT,
    ROWS_UNBOUNDED,
    with_columns,
    over,
    aggregate_grouping_sets,
    summarize,
    sum_exprs,
)
from buildtally.operators.percentiles import percentile, rank_histogram
from buildtally.operators.recent import get_builds_since
from buildtally.operators.stats import COUNT_OUTCOMES
from buildtally.operators.timeseries import fill_gaps

_FAILURE_PCT = exact_percent("sum(failure)", "sum(success + failure)")


def project_rollup(builds: DataFrame) -> DataFrame:
    """Roll up outcomes and machine time from project, branch and queue (`level` 3) to a grand total (`level` 0).

    Builds are pre-aggregated per job, so the grouping sets expand the aggregated rows rather than every build.
    """
    dimensions = ["project", "branch", "queue"]
    per_job = summarize(
        builds.filter(KNOWN_RESULT),
        [*dimensions, "job"],
        **COUNT_OUTCOMES,
        machine_sec="sum(duration_sec)",
        wasted_sec=f"sum(IF({SUCCEEDED}, 0, duration_sec))",
    )
    return aggregate_grouping_sets(
        per_job,
        [dimensions[:level] for level in (3, 2, 1, 0)],
        **{name: f"coalesce(sum({name}), 0)" for name in COUNT_OUTCOMES},
        failure_pct=f"coalesce({_FAILURE_PCT}, 0)",
        jobs="count(DISTINCT job)",
        machine_sec="coalesce(sum(machine_sec), 0)",
        wasted_sec="coalesce(sum(wasted_sec), 0)",
    )


def top_failing_jobs(builds: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` jobs by failure count, with their share of that day's failures."""
    daily = summarize(
        builds.filter(SUCCEEDED_OR_FAILED),
        [f"{to_date('start_time')} AS day", "job"],
        failure=f"count_if({FAILED})",
        total="count(*)",
    ).filter("failure > 0")
    ranked = with_columns(
        daily, place=f"row_number() {over(['day'], 'failure DESC, total, job')}"
    )
    top_jobs = ranked.filter(f"place <= {top_n:d}").join(
        summarize(daily, ["day"], all_failures="sum(failure)"), "day"
    )
    share = f"{exact_percent('failure', 'all_failures')} AS share_pct"
    return top_jobs.selectExpr("day", "place", "job", "failure", "total", share)


def rolling_job_stats(builds: DataFrame, days: int = 7) -> DataFrame:
    """Compute failure rate and exact p90 duration over the trailing `days`, daily from each job's first build to its last."""
    histogram_keys = [
        "job",
        f"{bucket_index('start_time', DAY)} AS started",
        "duration_sec",
    ]
    rolling_stats = summarize(
        _rank_trailing_windows(
            summarize(
                builds.filter(SUCCEEDED_OR_FAILED), histogram_keys, **COUNT_OUTCOMES
            ),
            days,
        ),
        ["job", "week", "day"],
        bucket=from_seconds(f"day * {DAY}"),
        **sum_exprs("success", "failure"),
        failure_pct=_FAILURE_PCT,
        p90_sec=percentile("duration_sec", 90),
        has_builds="any(started = day)",
    )
    with_last_bucket = with_columns(
        rolling_stats,
        last_bucket=f"max(IF(has_builds, bucket, NULL)) {over(['job'], 'bucket', ROWS_UNBOUNDED)}",
    )
    return fill_gaps(
        with_last_bucket.filter("bucket <= last_bucket"), ["job"], DAY
    ).selectExpr(
        "job",
        f"{to_date('bucket')} AS day",
        "coalesce(success, 0) AS success",
        "coalesce(failure, 0) AS failure",
        "failure_pct",
        "p90_sec",
    )


def _rank_trailing_windows(histogram: DataFrame, days: int) -> DataFrame:
    """Replicate daily histogram rows for each `day` whose trailing window includes them, and rank within each window.

    Rows are shuffled per week rather than per day, so a single sort serves all seven windows of a week.
    """
    weeks = f"sequence({floor_div('started', 7)}, {floor_div(f'started + {days - 1:d}', 7)})"
    running_window, full_window = (
        over(["job", "week"], "duration_sec", frame)
        for frame in (ROWS_THROUGH_CURRENT, ROWS_UNBOUNDED)
    )

    def in_trailing_window(day: str) -> str:
        return f"{day} - started BETWEEN 0 AND {days - 1:d}"

    def build_rank_expr(day: str) -> str:
        success_count = f"sum(IF({in_trailing_window(day)}, success, 0))"
        return f"struct({day} AS day, {success_count} {running_window} AS reached, {success_count} {full_window} AS population)"

    by_week = histogram.selectExpr("*", f"explode({weeks}) AS week")
    by_day = with_columns(
        by_week,
        ranks=f"array({', '.join(build_rank_expr(f'week * 7 + {weekday}') for weekday in range(7))})",
    )
    return by_day.selectExpr("* EXCEPT (ranks)", "inline(ranks)").filter(
        in_trailing_window("day")
    )


def period_comparison(history: DataFrame, today: date, days: int = 14) -> DataFrame:
    """Compare each job's metrics for the `days` full days before `today` with the preceding period of equal length."""
    start = today - timedelta(2 * days)
    midpoint = today - timedelta(days)
    builds_in_range = get_builds_since(history, start).filter(
        f"{SUCCEEDED_OR_FAILED} AND start_time < DATE '{today}'"
    )
    keys = ["job", "period"]
    labelled = with_columns(
        builds_in_range, period=f"IF(start_time < DATE '{midpoint}', 'before', 'after')"
    )
    histogram = summarize(labelled, [*keys, "duration_sec"], **COUNT_OUTCOMES)
    metrics = {
        "total": "sum(success + failure)",
        "failure_pct": _FAILURE_PCT,
        "p50_sec": percentile("duration_sec", 50),
    }
    period_stats = summarize(
        rank_histogram(histogram, keys, "duration_sec", "success"), keys, **metrics
    )
    pivot_exprs = {
        f"{metric}_{period}": f"max(IF(period = '{period}', {metric}, NULL))"
        for metric in metrics
        for period in ("before", "after")
    }
    return with_columns(
        summarize(period_stats, ["job"], **pivot_exprs),
        total_before="coalesce(total_before, 0)",
        total_after="coalesce(total_after, 0)",
        slowdown="try_divide(p50_sec_after, p50_sec_before)",
    )
