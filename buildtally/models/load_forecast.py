"""Forecast one week of hourly build starts for each queue."""

from datetime import datetime

from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import floor_div
from buildtally.functions.clock import HOUR, add_seconds, seconds_between
from buildtally.functions.literals import timestamp_literal
from buildtally.operators.frames import with_columns, over, summarize
from buildtally.workspace import checkpoint

_HOURS_PER_WEEK = 168
_WEEKLY_DECAY = 0.85

# An hour's own mean and the smoothed profile get equal weight when the profile predicts this many starts.
_SHRINKAGE_PRIOR_STARTS = 2000


def forecast_load(builds: DataFrame, start: datetime) -> DataFrame:
    """Return each queue's `forecast`, `actual` and previous-week `baseline` starts for the 168 hours from `start`.

    Trains on all builds strictly before `start`. The forecast is the weekday's mean volume times the hour's mean
    share of a day, with recent weeks weighted higher. High-volume queues give more weight to each hour's own mean.
    """
    offset = floor_div(seconds_between(timestamp_literal(start), "start_time"), HOUR)
    bucketed = with_columns(
        builds,
        age=f"-{floor_div(offset, _HOURS_PER_WEEK)}",
        hour=f"pmod({offset}, {_HOURS_PER_WEEK})",
    )
    hourly_starts = checkpoint(
        summarize(
            bucketed.filter("age >= 0"), ["queue", "age", "hour"], starts="count(*)"
        )
    )
    week_weights = _compute_week_weights(hourly_starts.filter("age > 0"))
    hour_spine = week_weights.filter("age = 1").selectExpr(
        "queue", f"explode(sequence(0L, {_HOURS_PER_WEEK - 1})) AS hour"
    )
    hourly_means = summarize(
        hourly_starts.join(week_weights, ["queue", "age"], "left"),
        ["queue", "hour"],
        actual="sum(IF(age = 0, starts, 0))",
        baseline="sum(IF(age = 1, starts, 0))",
        mean="sum(starts * share)",
    )
    hourly_means = hour_spine.join(hourly_means, ["queue", "hour"], "left").fillna(0)
    day_volume = "sum(mean) OVER (PARTITION BY queue, hour div 24)"
    hour_share = "try_divide(sum(mean) OVER (PARTITION BY queue, hour % 24), sum(mean) OVER (PARTITION BY queue))"
    smoothed = with_columns(
        hourly_means, profile=f"coalesce({day_volume} * {hour_share}, 0)"
    )
    return smoothed.selectExpr(
        "queue",
        f"{add_seconds(timestamp_literal(start), f'hour * {HOUR}')} AS bucket",
        "actual",
        "baseline",
        f"profile * (mean + {_SHRINKAGE_PRIOR_STARTS}) / (profile + {_SHRINKAGE_PRIOR_STARTS}) AS forecast",
    )


def _compute_week_weights(hourly_starts: DataFrame) -> DataFrame:
    """Compute the normalized weight of each past week, keyed by queue and `age`.

    Weights decay exponentially with age, and weeks before the queue reached its typical volume are down-weighted.
    This stops a few isolated old builds and the empty weeks after them from diluting the means; later quiet weeks count.
    """
    weekly_starts = summarize(hourly_starts, ["queue", "age"], starts="sum(starts)")
    decay = f"pow({_WEEKLY_DECAY}, age)"
    typical_volume = (
        f"try_divide(sum({decay} * starts * starts), sum({decay} * starts))"
    )
    queue_stats = summarize(
        weekly_starts, ["queue"], oldest="max(age)", usual=typical_volume
    )
    all_weeks = queue_stats.selectExpr(
        "*", "explode(sequence(1L, oldest)) AS age"
    ).join(weekly_starts, ["queue", "age"], "left")
    weighted = with_columns(
        all_weeks,
        weight=f"{decay} * pow(least(1, max(starts) {over(['queue'], 'age DESC')} / usual), 2)",
    )
    return weighted.selectExpr(
        "queue", "age", "weight / sum(weight) OVER (PARTITION BY queue) AS share"
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the total actual starts and the total absolute errors of the forecast and baseline."""
    return summarize(
        forecast,
        [],
        actual="sum(actual)",
        error="sum(abs(forecast - actual))",
        baseline_error="sum(abs(baseline - actual))",
    )
