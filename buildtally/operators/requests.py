"""Process report requests in batch, each with its own range and request time.

Joining requests to their job's builds would be quadratic for a popular job. Instead, builds are written to
ledgers of signed outcome counts ordered by end time, and each request is computed from three running totals:

      builds that had ended by the request time
    - builds that had ended before the request's first bucket
    + a correction for builds that span the start of that bucket.

Buckets are aligned to the hour, so there is one correction ledger for each hour boundary that a build crosses.
"""

from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import exact_percent, floor_div
from buildtally.functions.clock import DAY, HOUR, bucket_index, to_seconds
from buildtally.operators.frames import with_columns, summarize, sum_exprs
from buildtally.operators.joins import salted_join
from buildtally.operators.ordered import running_sums
from buildtally.operators.stats import OUTCOMES, filter_reportable_builds
from buildtally.operators.timeseries import DEFAULT_RANGE_HOURS, bucket_width
from buildtally.workspace import checkpoint

_HAS_JOB = "coalesce(job, '') <> ''"
_LEDGER_KEYS = ["job", "crossed_hour"]
_MAIN_LEDGER_ID = -(1 << 62)


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a null or empty job name."""
    return requests.filter(f"NOT {_HAS_JOB}")


def requested_reports(requests: DataFrame, builds: DataFrame) -> DataFrame:
    """For each request, count the outcomes of its job's builds that are in range and had finished by the request time."""
    lookup_keys = [*_LEDGER_KEYS, "at"]
    lookups = _explode_ledger_lookups(requests.filter(_HAS_JOB))
    placeholders = lookups.selectExpr(
        *lookup_keys, "true AS is_read", *(f"0 AS {name}" for name in OUTCOMES)
    )
    deltas = summarize(
        _entries(builds).unionByName(placeholders),
        lookup_keys,
        is_read="any(is_read)",
        **sum_exprs(*OUTCOMES),
    )
    running_totals = running_sums(
        checkpoint(deltas),
        _LEDGER_KEYS,
        "at",
        list(OUTCOMES),
        block_size=DAY,
        wanted="is_read",
    )
    outcome_counts = summarize(
        salted_join(lookups, running_totals, lookup_keys, "request_id"),
        ["request_id", "job"],
        **{name: f"sum(sign * {name}_so_far)" for name in OUTCOMES},
    )
    return with_columns(
        outcome_counts,
        failure_pct=f"coalesce({exact_percent('failure', 'success + failure')}, 0)",
    )


def _entries(builds: DataFrame) -> DataFrame:
    """Explode builds into ledger entries. Corrections flip sign if a build ends before it starts, as when DST ends."""
    hour_bounds = (
        f"{bucket_index('start_time', HOUR)}, {bucket_index('end_time', HOUR)}"
    )
    build_hours = filter_reportable_builds(builds).selectExpr(
        "*",
        f"posexplode(sequence(least({hour_bounds}), greatest({hour_bounds}))) AS (crossing, hour)",
    )
    sign = "IF(crossing > 0 AND end_time > start_time, -1, 1)"
    return build_hours.selectExpr(
        "job",
        f"IF(crossing = 0, {_MAIN_LEDGER_ID}, hour) AS crossed_hour",
        f"{to_seconds('end_time')} AS at",
        "false AS is_read",
        *(
            f"IF({condition}, {sign}, 0) AS {name}"
            for name, condition in OUTCOMES.items()
        ),
    )


def _explode_ledger_lookups(requests: DataFrame) -> DataFrame:
    hours = f"coalesce(range_hours, {DEFAULT_RANGE_HOURS})"
    with_range_end = with_columns(
        requests, until=to_seconds("requested_at"), width=bucket_width(hours)
    )
    with_bounds = with_columns(
        with_range_end,
        since=f"({floor_div(f'until - {HOUR}L * {hours}', 'width')} + 1) * width",
    )
    return with_bounds.selectExpr(
        "request_id",
        "job",
        f"""stack(3,
            {_MAIN_LEDGER_ID}, until, 1,
            {_MAIN_LEDGER_ID}, least(since - 1, until), -1,
            since div {HOUR}, until, 1) AS (crossed_hour, at, sign)""",
    )
