"""Read recent builds from an append-only history in two scans, without shuffling older records.

Filtering on start time alone would miss a later record that moves a build out of range. Instead, the first scan
builds a fixed-size bitmap filter of the builds with a record in range, and the second uses it to select their
records. Only the filter is broadcast. Each word covers 64 consecutive build numbers of a job, one bit each, and
tracks the first `line_id` at which any of them was in range. A record with an incorrect date therefore affects only
one word, and even a saturated filter excludes everything written before the range began.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from buildtally.functions.builds import KNOWN_RESULT
from buildtally.functions.literals import timestamp_literal
from buildtally.operators.frames import summarize
from buildtally.operators.history import BUILD_KEY_COLUMNS, latest_records
from buildtally.operators.joins import SIEVE_WORDS, bitmap_filter
from buildtally.workspace import checkpoint, checkpoint_with_metrics

REPORTED = ["number", "result", "start_time", "duration_sec"]

_SPAN = "shiftright(number, 6)"
_BIT = f"shiftleft(1L, int((number ^ xxhash64(job, {_SPAN})) & 63))"


class RangeView(NamedTuple):
    """The minimal set of `builds` needed to report from a given date onward, and all `jobs` that have a record."""

    builds: DataFrame
    jobs: DataFrame


def get_builds_since(history: DataFrame, since: date) -> DataFrame:
    """Return builds whose latest record starts at or after `since`. Both scans can skip older files."""
    in_range = f"start_time >= {timestamp_literal(since)}"
    words = summarize(
        history.filter(in_range),
        [f"{_word()} AS _word"],
        _bits=f"bit_or({_BIT})",
        _from="min(line_id)",
    )
    words, metrics = checkpoint_with_metrics(
        words.selectExpr("*", "0L AS _witnesses"), first_line="min(_from)"
    )
    recent_records = history.filter(
        f"line_id >= {metrics['first_line']}" if metrics["rows"] else "false"
    )
    return latest_records(_prefilter_records(recent_records, words)).filter(in_range)


def range_view(
    history: DataFrame,
    since: date,
    series: list[str],
    counts: str = "true",
    idle_series: bool = False,
) -> RangeView:
    """Select the builds needed to report from `since` onward, among those with a known result that match `counts`.

    A report only needs to know whether a series has any older builds, so just the lowest and highest older build
    numbers (`_witnesses`) are checked against their latest records. Only if neither still qualifies are all of
    the series' older records checked, using additional scans.

    A series with no build in range has no report and is not rescanned. Reports that roll up series, such as
    agents into their job, must set `idle_series` to include them.
    """
    in_range, before_range = (
        f"start_time {op} {timestamp_literal(since)}" for op in (">=", "<")
    )
    is_reportable = f"counts AND {KNOWN_RESULT}"
    records = history.selectExpr("line_id", *series, *REPORTED, f"{counts} AS counts")
    # Both consumers of span_stats read all of its rows and columns, so Spark computes it only once.
    span_stats = summarize(
        records.filter("counts"),
        [*series, f"IF({in_range}, {_SPAN}, NULL) AS span"],
        bits=f"bit_or({_BIT})",
        first_line="min(line_id)",
        lowest=f"min(IF({KNOWN_RESULT}, number, NULL))",
        highest=f"max(IF({KNOWN_RESULT}, number, NULL))",
    )
    words = summarize(
        span_stats.selectExpr("*", "explode(array(lowest, highest)) AS number"),
        [f"{_word()} AS _word"],
        _bits="bit_or(IF(span IS NULL, 0L, bits))",
        _from="min(IF(span IS NULL, NULL, first_line))",
        _witnesses=f"bit_or(IF(span IS NULL, {_BIT}, 0L))",
    )
    latest = (
        latest_records(_prefilter_records(records, words))
        .filter(is_reportable)
        .selectExpr(*series, *REPORTED)
    )
    builds_and_stats = checkpoint(
        latest.unionByName(span_stats, allowMissingColumns=True)
    )

    may_have_more = "any(span IS NULL AND try_add(lowest, 1) < highest)"
    needs_rescan = f"{may_have_more} AND count_if({before_range}) = 0 AND ({idle_series} OR count_if({in_range}) > 0)"
    series_to_rescan = summarize(builds_and_stats, series, doubt=needs_rescan).filter(
        "doubt"
    )
    builds = builds_and_stats.filter("start_time IS NOT NULL").selectExpr(
        *series, *REPORTED
    )
    if not series_to_rescan.isEmpty():
        candidates = bitmap_filter(
            records,
            bitmap_filter(
                records.filter(f"{is_reportable} AND {before_range}"),
                series_to_rescan,
                series,
            ),
            BUILD_KEY_COLUMNS,
        )
        builds = builds.union(
            create_placeholder_builds(
                latest_records(candidates).filter(is_reportable),
                series,
                "start_time",
                since,
            )
        )
    return RangeView(builds, builds_and_stats.selectExpr("job").distinct())


def create_placeholder_builds(
    rows: DataFrame, series: list[str], start: str, since: date
) -> DataFrame:
    """Create a placeholder for each row with `start` before `since`, representing its series' older builds in reports."""
    placeholder_exprs = (
        "0L AS number",
        "'SUCCESS' AS result",
        f"{start} AS start_time",
        "0L AS duration_sec",
    )
    return rows.filter(f"{start} < {timestamp_literal(since)}").selectExpr(
        *series, *placeholder_exprs
    )


def _word() -> str:
    return f"pmod(shiftright(xxhash64(job, {_SPAN}), 6), {SIEVE_WORDS:d})"


def _prefilter_records(records: DataFrame, words: DataFrame) -> DataFrame:
    """Apply the bitmap filter. If a record passes, so do all later records of that build, including the latest."""
    condition = (
        f"(({_BIT} & _bits) <> 0 AND line_id >= _from) OR ({_BIT} & _witnesses) <> 0"
    )
    return records.join(
        broadcast(words), expr(f"{_word()} = _word AND ({condition})"), "left_semi"
    )
