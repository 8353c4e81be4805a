"""Data quality checks for missing, late, stuck or stale build records."""

from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import floor_div
from buildtally.functions.builds import FINISHED, HAS_AGENT
from buildtally.functions.clock import bucket_start, to_date, to_millis
from buildtally.operators.frames import top_n_per_group, summarize
from buildtally.operators.history import (
    BUILD_KEY_COLUMNS,
    join_builds,
    latest_records,
    find_new_builds,
    one_per_build,
)
from buildtally.operators.joins import salted_join, bitmap_filter
from buildtally.operators.listings import explode_listings
from buildtally.operators.ordered import running_max
from buildtally.operators.percentiles import (
    compute_duration_percentiles,
    percentile,
    rank_histogram_in_blocks,
)
from buildtally.operators.records import filter_finished_builds, filter_timed_builds
from buildtally.operators.stats import filter_successful_builds
from buildtally.operators.timeseries import ReportRange
from buildtally.schemas import BUILD_KEY

REFRESH_MS = 5 * 60 * 1000


def agent_roster(builds: DataFrame, report_range: ReportRange) -> DataFrame:
    """List every agent each job has used, flagging those `recent` enough to appear in its report."""
    return summarize(
        builds.filter(HAS_AGENT),
        ["job", "agent"],
        builds="count(*)",
        first_start="min(start_time)",
        last_start="max(start_time)",
        recent=f"{bucket_start('max(start_time)', report_range.width)} > {report_range.cutoff}",
    )


def parameter_profile(details: DataFrame) -> DataFrame:
    """Profile build parameters by job and action index, using the latest fetch of each build."""
    actions = latest_records(details, "fetch_id").selectExpr(
        "job", "posexplode(actions.parameters) AS (action_index, parameters)"
    )
    entries = actions.selectExpr(
        "job",
        "action_index",
        "parameters.name AS names",
        "posexplode(parameters) AS (position, entry)",
    ).selectExpr(
        "job",
        "action_index",
        "entry.*",
        "array_position(names, entry.name) = position + 1 AS is_first",
    )
    return summarize(
        entries.filter("name IS NOT NULL"),
        ["job", "action_index", "name"],
        entries="count(*)",
        builds="count_if(is_first)",
        empty_values="count_if(coalesce(value, '') = '')",
        distinct_values="count(DISTINCT value)",
    )


def build_number_gaps(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Find build number gaps in each job's history and count the numbers the server has `listed` in each gap.

    Known build numbers are grouped by the preceding stored number, so gaps never need to be enumerated.
    """
    stored = history.selectExpr("job", "number", "number AS stored")
    listed = explode_listings(listings).selectExpr("job", "number", "bigint(NULL)")
    build_numbers = summarize(
        stored.union(listed), BUILD_KEY_COLUMNS, stored="max(stored)"
    )
    with_previous = running_max(build_numbers, ["job"], "number", "stored", "previous")
    ranges = summarize(
        with_previous,
        ["job", "previous"],
        next="max(stored)",
        listed="count_if(stored IS NULL)",
    )
    return ranges.filter("next - 1 > previous").selectExpr(
        "job",
        "previous + 1 AS first_missing",
        "next - 1 AS last_missing",
        "next - 1 - previous AS missing",
        "listed",
    )


def history_freshness(job_listings: DataFrame, history: DataFrame) -> DataFrame:
    """Measure how far each job's history lags its latest listing. Expects all decoded listings, valid or not."""
    latest_listings = top_n_per_group(
        job_listings.selectExpr(
            "job", "listing_id", "nullif(latest_numbers, array()) AS numbers"
        ),
        ["job"],
        "numbers IS NULL, listing_id DESC",
    )
    jobs = latest_listings.join(
        summarize(history, ["job"], last_stored="max(number)"), "job", "full"
    )
    state_expr = """CASE
        WHEN numbers IS NULL THEN 'unlisted'
        WHEN last_stored IS NULL THEN 'new'
        WHEN array_min(numbers) - 1 > last_stored THEN 'overrun'
        WHEN array_max(numbers) > last_stored THEN 'behind'
        ELSE 'current' END"""
    return jobs.selectExpr(
        "job",
        "last_stored",
        "array_max(numbers) AS last_listed",
        "bigint(array_size(filter(numbers, n -> last_stored IS NULL OR n > last_stored))) AS backlog",
        f"{state_expr} AS state",
    )


def ingest_lag(details: DataFrame, refresh_ms: int = REFRESH_MS) -> DataFrame:
    """Summarize the lag from build end to first finished fetch, and count `late` builds, per job and day.

    Millisecond lags have high cardinality, so each group's histogram is ranked in blocks rather than all at once.
    """
    keys = ["job", "day"]
    lags = one_per_build(filter_timed_builds(details), "fetch_id").selectExpr(
        "job",
        f"{to_date('fetched_at')} AS day",
        f"{to_millis('fetched_at')} - timestamp_ms - duration_ms AS lag_ms",
    )
    histogram = summarize(lags, [*keys, "lag_ms"], builds="count(*)")
    return summarize(
        rank_histogram_in_blocks(
            histogram, keys, "lag_ms", "builds", block_size=REFRESH_MS
        ),
        keys,
        builds="sum(builds)",
        late=f"sum(IF(lag_ms > {refresh_ms:d}, builds, 0))",
        p50_ms=percentile("lag_ms", 50),
        p90_ms=percentile("lag_ms", 90),
        max_ms="max(lag_ms)",
    )


def overdue_builds(history: DataFrame, details: DataFrame) -> DataFrame:
    """Find builds that, at their latest fetch, were still running past their job's p90 successful-build duration."""
    running_sec = floor_div(f"{to_millis('fetched_at')} - timestamp_ms", 1000)
    build_status = summarize(
        details,
        BUILD_KEY_COLUMNS,
        finished=f"bool_or({FINISHED})",
        agent="max_by(built_on, fetch_id)",
        running_sec=f"max_by({running_sec}, fetch_id)",
    )
    running_builds = find_new_builds(
        build_status.filter("NOT finished"),
        bitmap_filter(history, details.filter(f"NOT {FINISHED}"), BUILD_KEY_COLUMNS),
    )
    job_p90 = compute_duration_percentiles(
        filter_successful_builds(latest_records(history)), ["job"], p90_sec=90
    )
    overdue = salted_join(running_builds, job_p90, ["job"], "number").filter(
        "running_sec > p90_sec"
    )
    return overdue.selectExpr("job", "number", "agent", "running_sec", "p90_sec")


def record_drift(history: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row for each field that differs between a stored build and its latest finished fetch."""
    fetched = latest_records(filter_finished_builds(details), "fetch_id").selectExpr(
        *BUILD_KEY, "result AS fetched_result", "duration_ms", "built_on"
    )
    unpivot_expr = f"""stack(3,
        'result', result, fetched_result,
        'duration_sec', string(duration_sec), string({floor_div("duration_ms", 1000)}),
        'agent', agent, built_on) AS (field, stored_value, fetched_value)"""
    builds = latest_records(bitmap_filter(history, details, BUILD_KEY_COLUMNS))
    field_values = join_builds(builds, fetched).selectExpr(*BUILD_KEY, unpivot_expr)
    return field_values.filter("stored_value IS DISTINCT FROM fetched_value")
