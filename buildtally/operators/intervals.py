"""Concurrency and sessionization over build time intervals.

These operators avoid self-joins. Builds are first aggregated per timestamp or time bucket, so the number of rows
a task sorts is bounded by the time range, regardless of how many builds share an agent or a change.
"""

from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import floor_div
from buildtally.functions.clock import add_seconds, to_seconds
from buildtally.operators.frames import (
    ROWS_THROUGH_CURRENT,
    with_columns,
    over,
    summarize,
)


def explode_interval_events(builds: DataFrame, bucket_sec: int) -> DataFrame:
    """Split builds into buckets of `bucket_sec` seconds and emit a start and an end event for each segment.

    Each event has a `step` (1 or -1) and a time in seconds, `at`. Each bucket (`slot`) contains every build that
    ran in it, so a sweep line can process it independently. `is_start` marks the build's actual start.
    A build with a zero or negative duration emits both events in the same second.
    """
    intervals = with_columns(
        builds,
        _from=to_seconds("start_time"),
        _to=to_seconds("greatest(start_time, end_time)"),
    )
    buckets_expr = f"sequence({floor_div('_from', bucket_sec)}, {floor_div('greatest(_from, _to - 1)', bucket_sec)})"
    events_expr = f"stack(2, greatest(_from, slot * {bucket_sec}), 1, least(_to, (slot + 1) * {bucket_sec}), -1) AS (at, step)"
    events = intervals.selectExpr("*", f"explode({buckets_expr}) AS slot").selectExpr(
        "*", events_expr
    )
    return events.selectExpr(
        "* EXCEPT (_from, _to)", "step = 1 AND at = _from AS is_start"
    )


def concurrency_expr(keys: list[str]) -> str:
    """Build a window expression over aggregated events that counts running builds after each second's events."""
    return f"sum(step) {over([*keys, 'slot'], 'at')}"


def count_running_builds(
    builds: DataFrame, keys: list[str], bucket_sec: int
) -> DataFrame:
    """Count `running` builds per group and bucket from time `at` for `seconds`. `opened` counts segments starting then."""
    events = explode_interval_events(builds.filter("end_time > start_time"), bucket_sec)
    deltas = summarize(
        events, [*keys, "slot", "at"], step="sum(step)", opened="count_if(step = 1)"
    )
    return with_columns(
        deltas,
        running=concurrency_expr(keys),
        seconds=f"lead(at) {over([*keys, 'slot'], 'at')} - at",
    )


def assign_burst_ids(
    buckets: DataFrame, keys: list[str], max_gap_sec: int
) -> DataFrame:
    """Sessionize each group, adding a 1-based `burst` ID that increments when starts are over `max_gap_sec` apart.

    `buckets` has one row per group and `slot` of `max_gap_sec` seconds, with its `first_start` and `last_start`.
    A longer gap cannot fit inside a bucket, so burst boundaries only fall between rows.
    """
    cutoff = add_seconds(f"lag(last_start) {over(keys, 'slot')}", max_gap_sec)
    flagged = with_columns(buckets, _begins=f"IF(first_start <= {cutoff}, 0, 1)")
    return with_columns(
        flagged, burst=f"sum(_begins) {over(keys, 'slot', ROWS_THROUGH_CURRENT)}"
    ).drop("_begins")
