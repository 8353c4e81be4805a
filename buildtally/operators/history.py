"""Deduplicate, merge and validate an append-only history of build records."""

from pyspark.sql import DataFrame

from buildtally.errors import UnknownResultError
from buildtally.functions.builds import UNKNOWN_RESULT
from buildtally.operators.frames import top_n_per_group, drop_nulls, summarize
from buildtally.operators.joins import bitmap_filter
from buildtally.schemas import BUILD_KEY, BUILD_RECORD

# Every per-build shuffle uses this key order, so consecutive steps can reuse the same partitioning.
# The number goes first because it resolves most comparisons without comparing job names.
BUILD_KEY_COLUMNS = ["number", "job"]


def one_per_build(rows: DataFrame, order: str) -> DataFrame:
    """Deduplicate by build key, keeping the first row in the given order."""
    return top_n_per_group(
        drop_nulls(rows, BUILD_KEY_COLUMNS), BUILD_KEY_COLUMNS, order
    )


def latest_records(history: DataFrame, order_by: str = "line_id") -> DataFrame:
    """Return the most recently written record for each build."""
    return one_per_build(history, f"{order_by} DESC")


def get_build_keys(rows: DataFrame) -> DataFrame:
    """Return the distinct build keys in `rows`."""
    return rows.selectExpr(*BUILD_KEY_COLUMNS).distinct()


def join_builds(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two DataFrames with one row per build, reusing their partitioning by build key.

    Both sides grow with the data, and build numbers compress so well that Spark's file-size estimate
    would lead it to broadcast many millions of rows. The hint forces a sort-merge join instead.
    """
    return left.join(right.hint("merge"), list(BUILD_KEY), how)


def find_new_builds(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Return the candidate builds that are not in the history."""
    return join_builds(candidates, get_build_keys(history), "left_anti")


def merge_history(
    history: DataFrame, incoming: DataFrame, order_by: str = "line_id"
) -> DataFrame:
    """Merge two histories by build key, insert-only: keep stored builds and add each new build's latest record."""
    new_builds = find_new_builds(latest_records(incoming, order_by), history)
    return (
        latest_records(history, order_by)
        .selectExpr(*BUILD_RECORD)
        .union(new_builds.selectExpr(*BUILD_RECORD))
    )


def count_ingested_builds(history: DataFrame, new_builds: DataFrame) -> DataFrame:
    """Count, per job, the builds `stored` before a collection run and the builds it `added`."""
    tagged = (
        get_build_keys(history)
        .selectExpr("job", "false AS is_new")
        .union(new_builds.selectExpr("job", "true"))
    )
    return summarize(
        tagged, ["job"], stored="count_if(NOT is_new)", added="count_if(is_new)"
    )


def compact_records(history: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Return each build's latest record, with its number of `versions` and whether any two are `conflicting`.

    To compact incrementally, pass a `previous` result in place of the records it was computed from.
    """
    content = (
        f"struct({', '.join(name for name in BUILD_RECORD if name not in BUILD_KEY)})"
    )
    columns = (*BUILD_KEY_COLUMNS, "line_id", f"{content} AS content")
    records = history.selectExpr(*columns, "1L AS versions", "false AS conflicting")
    builds = summarize(
        (
            records
            if previous is None
            else records.union(previous.selectExpr(*columns, "versions", "conflicting"))
        ),
        BUILD_KEY_COLUMNS,
        record="max_by(content, line_id)",
        line_id="max(line_id)",
        versions="sum(versions)",
        conflicting="any(conflicting) OR min(content) <> max(content)",
    )
    return builds.selectExpr(
        *BUILD_KEY, "record.*", "line_id", "versions", "conflicting"
    )


def unknown_results(history: DataFrame) -> DataFrame:
    """Return builds whose latest record has an unknown result, prefiltering to avoid shuffling the full history."""
    candidates = bitmap_filter(
        history, history.filter(UNKNOWN_RESULT), BUILD_KEY_COLUMNS
    )
    return latest_records(candidates).filter(UNKNOWN_RESULT)


def require_known_results(builds: DataFrame) -> None:
    """Raise `UnknownResultError` if any build, regardless of age, has an unknown result."""
    invalid = (
        builds.filter(UNKNOWN_RESULT).selectExpr("job", "number", "result").first()
    )
    if invalid:
        raise UnknownResultError(
            f"build {invalid.number} of job {invalid.job!r} has the result {invalid.result!r}"
        )
