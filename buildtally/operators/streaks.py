"""Analyze each job's sequence of successes and failures for streaks, time to recovery and flakiness.

Builds are ordered by start time, then number, without sorting them all at once. Each build starts as its own
*segment*, and adjacent segments are merged within progressively coarser partitions. Each partition passes at most two
segments on for merging, so no task sorts many rows, even if all of a job's builds start in the same second.
"""

from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import exact_percent, floor_div
from buildtally.functions.builds import (
    SUCCEEDED_OR_FAILED,
    FAILED,
    HAS_CHANGE,
    SUCCEEDED,
)
from buildtally.functions.clock import HOUR, seconds_between, bucket_index
from buildtally.operators.frames import (
    ROWS_THROUGH_CURRENT,
    with_columns,
    over,
    summarize,
    sum_exprs,
)
from buildtally.operators.joins import salted_join
from buildtally.operators.ordered import NUMBERS_PER_BLOCK

# A segment keeps the `start_time` and `number` of its first build.
_BUILD_ORDER = "start_time, number"
_FIRST_BUILD = {"start_time": "min(start_time)", "number": "min_by(number, place)"}

# Merge by block of build numbers within each second, then by hour, then across all time.
_MERGE_LEVELS = (
    {"second": "start_time", "block": floor_div("number", NUMBERS_PER_BLOCK)},
    {"hour": bucket_index("start_time", HOUR)},
    {},
)


def failure_streaks(builds: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive failures, with the time until the next successful build finished.

    A segment is a run of failures plus, if `fixed_at` is set, the success that follows them. A segment between
    two successes is `complete` and is not merged further. Merged segments are read from running aggregates at
    their last row, so a task holds only its sorted rows and needs no aggregation hash table.
    """
    segments = with_columns(
        builds.filter(SUCCEEDED_OR_FAILED),
        last_number="number",
        failures=f"bigint({FAILED})",
        fixed_at=f"IF({SUCCEEDED}, end_time, NULL)",
        complete="bigint(NULL)",
    )
    for level in _MERGE_LEVELS:
        partition_keys = [*level, "complete", "job"]
        ordered_window = over(partition_keys, _BUILD_ORDER)
        running_window = over(partition_keys, _BUILD_ORDER, ROWS_THROUGH_CURRENT)
        ordered = with_columns(
            with_columns(segments, **level),
            opens=f"lag(fixed_at IS NOT NULL, 1, true) {ordered_window}",
            is_last=f"lead(number) {ordered_window} IS NULL",
            fixes=f"count(fixed_at) {running_window}",
            failed=f"sum(failures) {running_window}",
            last_failure=f"last(IF(failures > 0, last_number, NULL), true) {running_window}",
        )
        segment_start = (
            "IF(opens, struct(start_time, number, failed - failures AS failed), NULL)"
        )
        segment_ends = with_columns(
            ordered, opening=f"last({segment_start}, true) {running_window}"
        ).filter("is_last OR fixed_at IS NOT NULL")
        merged = segment_ends.selectExpr(
            "job",
            "complete",
            "opening.start_time",
            "opening.number",
            "last_failure AS last_number",
            "failed - opening.failed AS failures",
            "fixed_at",
            "fixes - int(fixed_at IS NOT NULL) AS fixes_before",
        )
        segments = with_columns(
            merged,
            complete="IF(fixes_before > 0 AND fixed_at IS NOT NULL, number, complete)",
        )
        segments = segments.filter("failures > 0 OR complete IS NULL")
    return segments.filter("failures > 0").selectExpr(
        "job",
        "number AS first_number",
        "last_number",
        "failures",
        "start_time AS broken_at",
        "fixed_at",
        f"{seconds_between('start_time', 'fixed_at')} AS repair_sec",
    )


def flaky_jobs(builds: DataFrame) -> DataFrame:
    """Compute how often each job is retried for the same change and queue, and how often the result flips."""
    segments = with_columns(
        builds.filter(f"{SUCCEEDED_OR_FAILED} AND {HAS_CHANGE}"),
        builds="1",
        seconds="duration_sec",
        first_sec="duration_sec",
        first_failed=FAILED,
        last_failed=FAILED,
        flips="0",
    )
    for level in _MERGE_LEVELS:
        partition_keys = [*level, "change_id", "job", "queue"]
        ordered = with_columns(
            with_columns(segments, **level),
            place=f"row_number() {over(partition_keys, _BUILD_ORDER)}",
            follows_failure=f"lag(last_failed) {over(partition_keys, _BUILD_ORDER)}",
        )
        segments = summarize(
            ordered,
            partition_keys,
            **_FIRST_BUILD,
            **sum_exprs("builds", "seconds"),
            first_sec="min_by(first_sec, place)",
            first_failed="min_by(first_failed, place)",
            last_failed="max_by(last_failed, place)",
            flips="sum(flips) + count_if(follows_failure <> first_failed)",
        )
    recovered_count = "count_if(flips > IF(first_failed, 0, 1))"
    return summarize(
        segments,
        ["job"],
        series="count(*)",
        retried="count_if(builds > 1)",
        recovered=recovered_count,
        flips="sum(flips)",
        retry_sec="sum(seconds - first_sec)",
        recovered_pct=exact_percent(recovered_count, "count(*)"),
    )


def init_streak_states(builds: DataFrame) -> DataFrame:
    """Create a single-build streak state for each success or failure, as input to `merge_streak_states`."""
    sort_key = f"struct({_BUILD_ORDER})"
    return with_columns(
        builds.filter(SUCCEEDED_OR_FAILED),
        failures=f"IF({FAILED}, 1L, 0L)",
        broken_at=f"IF({FAILED}, start_time, NULL)",
        last_success=f"IF({SUCCEEDED}, {sort_key}, NULL)",
        last_build=sort_key,
    )


def merge_streak_states(states: DataFrame, keys: list[str]) -> DataFrame:
    """Merge the streak states of non-overlapping segments of a job's builds into one state per group.

    A state holds a segment's trailing streak: the `failures` after its `last_success` and when they began.
    """
    last_successes = summarize(states, keys, _turn="max(last_success)")
    trailing_states = salted_join(states, last_successes, keys, "last_build").filter(
        "_turn IS NULL OR last_build >= _turn"
    )
    return summarize(
        trailing_states,
        keys,
        failures="sum(failures)",
        broken_at="min(broken_at)",
        last_success="max(last_success)",
        last_build="max(last_build)",
    )
