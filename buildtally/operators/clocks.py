"""Estimate and correct clock offsets in history records, which store host-local time without a time zone."""

from pyspark.sql import DataFrame

from buildtally.functions.clock import seconds_between, try_from_seconds, to_seconds
from buildtally.operators.frames import with_columns, summarize
from buildtally.operators.history import BUILD_KEY_COLUMNS, join_builds, one_per_build
from buildtally.operators.joins import salted_join, bitmap_filter
from buildtally.operators.records import get_storable_fetches
from buildtally.schemas import BUILD_RECORD
from buildtally.sources.answers import decode_details, get_valid_details

MIN_ANCHORS = 3


def get_reference_start_times(
    target_builds: DataFrame,
    details: DataFrame,
    responses: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Return the UTC `true_start` of each target build that has one. May include a few bitmap filter false positives.

    Sources in priority order: the first storable fetch, the first storable raw response, then the latest record
    in `history`. Inputs are filtered first to avoid decoding and shuffling rows for unrelated builds.
    """
    details, responses, history = (
        bitmap_filter(df, target_builds, BUILD_KEY_COLUMNS)
        for df in (details, responses, history)
    )
    decoded_fetches, raw_fetches = (
        get_storable_fetches(df)
        for df in (details, get_valid_details(decode_details(responses)))
    )
    candidate_starts = (
        decoded_fetches.selectExpr(
            *BUILD_KEY_COLUMNS,
            "start_time AS true_start",
            "0 AS trust",
            "fetch_id AS place",
        )
        .union(
            raw_fetches.selectExpr(*BUILD_KEY_COLUMNS, "start_time", "1", "fetch_id")
        )
        .union(history.selectExpr(*BUILD_KEY_COLUMNS, "start_time", "2", "~line_id"))
    )
    return one_per_build(candidate_starts, "trust, place").drop("trust", "place")


def estimate_clock_offsets(
    builds: DataFrame, reference_starts: DataFrame, min_anchors: int = MIN_ANCHORS
) -> DataFrame:
    """Estimate each job's `offset_sec` ahead of UTC from its `anchors`, the builds with a reference start time.

    The offset is the time difference shared by a strict majority of anchors and at least `min_anchors`, otherwise null.
    """
    truncated_start = (
        "true_start - make_dt_interval(0, 0, 0, extract(SECOND FROM true_start) % 1)"
    )
    joined = with_columns(
        join_builds(builds, reference_starts, "left"), true_start=truncated_start
    )
    difference_expr = f"{seconds_between('true_start', 'start_time')} AS difference"
    has_consensus = f"2 * max(votes) > sum(votes) AND max(votes) >= {min_anchors:d}"
    offset_counts = summarize(
        joined, ["job", difference_expr], votes="count(true_start)"
    )
    return summarize(
        offset_counts,
        ["job"],
        anchors="sum(votes)",
        offset_sec=f"IF({has_consensus}, max_by(difference, votes), NULL)",
    )


def apply_clock_offsets(builds: DataFrame, offsets: DataFrame) -> DataFrame:
    """Subtract each job's clock offset from its start and end times. Results outside years 1 to 9999 become null."""
    time_columns = ("start_time", "end_time")
    adjusted_times = {
        name: try_from_seconds(f"({to_seconds(name)} - coalesce(offset_sec, 0))")
        for name in time_columns
    }
    builds_with_offset = salted_join(builds, offsets, ["job"], "number")
    return with_columns(builds_with_offset, **adjusted_times).selectExpr(
        *BUILD_RECORD, "anchors", "offset_sec"
    )
