"""Detect days on which a job deviates from its baseline volume, failure rate or duration."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from buildtally.functions.clock import DAY, to_date, week_start
from buildtally.operators.frames import with_columns, summarize
from buildtally.operators.stats import compute_bucket_metrics
from buildtally.operators.timeseries import DEFAULT_RANGE_HOURS

# Scales a median absolute deviation to a standard deviation.
_MAD_TO_SIGMA = 1.4826

# Noise floors for the daily log median duration: per build and day to day.
_BUILD_NOISE = 0.25
_DAY_NOISE = 0.05

# A job is in regular use from the first week that reaches this fraction of its typical weekly build count.
_SHARE_OF_REGULAR_USE = 0.2


def compute_daily_scores(
    builds: DataFrame,
    as_of: datetime,
    range_hours: int = DEFAULT_RANGE_HOURS,
    min_days: int = 7,
    min_builds: int = 100,
) -> DataFrame:
    """Return the `observed` value, `expected` value and anomaly `score` per job, report day and `metric`.

    The baseline uses all builds before the report window, regardless of age. `judged` is true if the baseline has
    at least `min_days` values or, for failure rate and duration, `min_builds` builds. Deviations are normalised by
    the sampling noise for that day's build count, then scaled down by the job's historical overdispersion.
    Weekends have a separate volume baseline, and an incomplete day is never flagged for low volume.
    """
    report_start = (as_of - timedelta(hours=range_hours)).date() + timedelta(1)
    today = f"DATE '{as_of.date()}'"
    daily_metrics = with_columns(
        _build_daily_series(builds, today), learned=f"day < DATE '{report_start}'"
    )
    metric_window = "OVER (PARTITION BY job, metric)"
    baseline_deviation = "IF(learned, abs(departure), NULL)"
    scored = with_columns(
        _compute_deviations(daily_metrics),
        score=f"departure / greatest(1, {_MAD_TO_SIGMA} * median({baseline_deviation}) {metric_window})",
        judged=f"count({baseline_deviation}) {metric_window} >= {min_days:d} OR sum(IF(learned, sample, 0)) {metric_window} >= {min_builds:d}",
    )
    is_partial_day_drop = f"metric = 'builds' AND score < 0 AND day >= {today}"
    return scored.filter("NOT learned AND observed IS NOT NULL").selectExpr(
        "job",
        "day",
        "metric",
        "observed",
        "expected",
        f"IF({is_partial_day_drop}, 0, score) AS score",
        "judged",
    )


def detect_anomalies(scores: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return rows with enough history and an absolute score of at least `threshold`, labelled by `direction`."""
    flagged = scores.filter(f"judged AND abs(score) >= {threshold:f}")
    return flagged.selectExpr(
        "* EXCEPT (judged)", "IF(score > 0, 'high', 'low') AS direction"
    )


def find_insufficient_history(scores: DataFrame) -> DataFrame:
    """Return the jobs and metrics with too little history for a baseline, with their number of report `days`."""
    return summarize(scores.filter("NOT judged"), ["job", "metric"], days="count(*)")


def _build_daily_series(builds: DataFrame, today: str) -> DataFrame:
    """Build a gap-filled daily series per job, so that a job that stopped running shows zero volume.

    Each series runs from the job's first day to today or its last day, whichever is later. The per-job map holds
    only one entry for each day on which the job ran.
    """
    metrics_struct = "struct(total + aborted AS builds, failure, total, success, success_duration_min_50th AS minutes)"
    jobs = summarize(
        with_columns(
            compute_bucket_metrics(builds, ["job"], DAY), day=to_date("bucket")
        ),
        ["job"],
        first_day="min(day)",
        last_day=f"greatest(max(day), {today})",
        by_day=f"map_from_entries(collect_list(struct(day, {metrics_struct})))",
    )
    date_spine = jobs.selectExpr(
        "job", "by_day", "explode(sequence(first_day, last_day)) AS day"
    )
    return date_spine.selectExpr(
        "job",
        "day",
        *(
            f"coalesce(by_day[day].{name}, 0) AS {name}"
            for name in ("builds", "failure", "total", "success")
        ),
        "by_day[day].minutes AS minutes",
    )


def _compute_deviations(daily_metrics: DataFrame) -> DataFrame:
    """Return three deviations per job and day, in units of sampling noise: Poisson for volume, binomial for failures.

    Days before a job is in regular use are excluded from its volume baseline, so that the empty days after a few
    isolated early builds do not bias it.
    """
    job_window = "OVER (PARTITION BY job)"
    with_weekly_counts = with_columns(
        daily_metrics,
        in_week=f"sum(IF(learned, builds, 0)) OVER (PARTITION BY job, {week_start('day')})",
    )
    weekly_baseline = f"try_divide(sum(IF(learned, builds * in_week, 0)) {job_window}, sum(IF(learned, builds, 0)) {job_window})"
    in_regular_use = f"max(in_week) OVER (PARTITION BY job ORDER BY day) >= {_SHARE_OF_REGULAR_USE} * {weekly_baseline}"
    with_baselines = with_columns(
        with_columns(with_weekly_counts, volume=f"IF({in_regular_use}, builds, NULL)"),
        usual_builds="median(IF(learned, volume, NULL)) OVER (PARTITION BY job, weekday(day) >= 5)",
        usual_rate=f"(sum(IF(learned, failure, 0)) {job_window} + 0.5d) / (sum(IF(learned, total, 0)) {job_window} + 1)",
        usual_minutes=f"median(IF(learned, minutes, NULL)) {job_window}",
        rate="try_divide(failure, total)",
    )
    deviance = """2 * (IF(failure = 0, 0, failure * ln(rate / usual_rate))
        + IF(success = 0, 0, success * ln((1 - rate) / (1 - usual_rate))))"""
    duration_noise = f"sqrt(try_divide({_BUILD_NOISE**2}d, success) + {_DAY_NOISE**2}d)"
    return with_baselines.selectExpr(
        "job",
        "day",
        "learned",
        f"""stack(3,
            'builds', 0L, double(builds), usual_builds, 2 * (sqrt(volume + 0.375) - sqrt(usual_builds + 0.375)),
            'failure_pct', total, 100 * rate, 100 * usual_rate, signum(rate - usual_rate) * sqrt(abs({deviance})),
            'p50_minutes', success, minutes, usual_minutes,
                (log1p(60 * minutes) - log1p(60 * usual_minutes)) / {duration_noise}
        ) AS (metric, sample, observed, expected, departure)""",
    )
