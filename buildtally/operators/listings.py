"""Determine which builds the server has listed and which of them a collector should store.

`listings` must be usable, decoded listings, with the arrays `latest_numbers` and `all_numbers`.
Where `history` is only used to identify known jobs, its build number index can be passed instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from buildtally.functions.builds import FINISHED, HAS_QUEUE, RUNNABLE, HAS_TIMESTAMP
from buildtally.functions.clock import to_date
from buildtally.operators.frames import with_columns, top_n_per_group, summarize
from buildtally.operators.history import (
    BUILD_KEY_COLUMNS,
    get_build_keys,
    join_builds,
    find_new_builds,
    one_per_build,
)
from buildtally.operators.joins import salted_join, bitmap_filter
from buildtally.operators.records import (
    GATED_BUILDS,
    RecordRules,
    extract_build_params,
    build_records,
    filter_finished_builds,
    get_storable_fetches,
)
from buildtally.schemas import BUILD_KEY, BUILD_RECORD

# The build server's JSON endpoint for a job or a build, and the query that lists all of a job's builds.
_API_PATH = "/api/json"
_ALL_BUILDS_QUERY = "?tree=allBuilds[number]"


def explode_listings(listings: DataFrame, keeping: Sequence[str] = ()) -> DataFrame:
    """Explode each listing into one row per distinct number in either array, with an `in_full_listing` flag."""
    all_numbers = "coalesce(all_numbers, array())"
    numbers = f"array_union({all_numbers}, coalesce(latest_numbers, array()))"
    entries = listings.selectExpr("*", f"size({all_numbers}) AS _in_full").selectExpr(
        "*", f"posexplode({numbers}) AS (_position, number)"
    )
    in_full_listing = "_position < _in_full AS in_full_listing"
    return entries.selectExpr(
        "listing_id", "job", "number", "fetched_at", in_full_listing, *keeping
    )


def considered_entries(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per listing and `number`, preferring `latest_numbers` for known jobs and `all_numbers` otherwise."""
    numbers = "IF(known, coalesce(latest_numbers, all_numbers), coalesce(all_numbers, latest_numbers))"
    flagged = salted_join(
        listings, _get_known_jobs(history), ["job"], "listing_id", "left"
    )
    return flagged.selectExpr("*", f"explode({numbers}) AS number").drop(
        "known", "latest_numbers", "all_numbers"
    )


def summarize_listed_builds(listings: DataFrame) -> DataFrame:
    """Return each build's listing count and first and last listing times. `listings` must be deduplicated."""
    return summarize(
        explode_listings(listings),
        BUILD_KEY,
        listings="count(*)",
        first_listed_at="min(fetched_at)",
        last_listed_at="max(fetched_at)",
        in_full_listing="bool_or(in_full_listing)",
    )


def get_listed_builds(
    listings: DataFrame, history: DataFrame, covering: DataFrame | None = None
) -> DataFrame:
    """Return the distinct build keys from `considered_entries`.

    Every poll repeats builds that were processed long ago. If `covering` is given, a bitmap filter drops
    most builds that are not in it before the shuffle.
    """
    entries = considered_entries(listings, history).selectExpr(*BUILD_KEY)
    return get_build_keys(
        entries
        if covering is None
        else bitmap_filter(entries, covering, BUILD_KEY_COLUMNS)
    ).selectExpr(*BUILD_KEY)


def get_listed_details(listed: DataFrame, details: DataFrame) -> DataFrame:
    """Join listed builds to their details. Builds whose details have not arrived are left for a later run."""
    return join_builds(listed, details)


def get_listed_records(
    listings: DataFrame,
    details: DataFrame,
    history: DataFrame,
    rules: RecordRules = GATED_BUILDS,
) -> DataFrame:
    """Return a record for each listed, storable build. Details are flattened first to avoid shuffling their actions."""
    return get_listed_details(
        get_listed_builds(listings, history, covering=details),
        build_records(details, rules),
    )


def get_records_with_run_day(
    listings: DataFrame, details: DataFrame, rules: RecordRules = GATED_BUILDS
) -> DataFrame:
    """Return each build's record and `run_day`, the first day on which it was both listed and storable.

    The record matches what a run at the end of that day would have produced from the fetches available then.
    """
    entries = bitmap_filter(explode_listings(listings), details, BUILD_KEY_COLUMNS)
    listed = summarize(
        entries, BUILD_KEY_COLUMNS, listed_day=to_date("min(fetched_at)")
    )
    fetches = with_columns(
        get_storable_fetches(details, rules), fetch_day=to_date("fetched_at")
    )
    daily_fetches = top_n_per_group(
        fetches, [*BUILD_KEY_COLUMNS, "fetch_day"], "fetch_id"
    )
    candidates = with_columns(
        get_listed_details(listed, daily_fetches),
        run_day="greatest(listed_day, fetch_day)",
    )
    return one_per_build(candidates, "run_day, fetch_id").selectExpr(
        *BUILD_RECORD, "run_day"
    )


def poll_requests(
    settings: DataFrame, listings: DataFrame, details: DataFrame, history: DataFrame
) -> DataFrame:
    """Generate the URLs that a poller should fetch next for the runnable jobs.

    Each job gets one listing request with a null `number`, for the full listing if nothing is stored yet.
    Each listed build that is neither stored nor known to be finished gets a detail request.
    """
    job_url = "trim(TRAILING '/' FROM server_url) || '/job/' || replace(url_encode(job), '+', '%20') AS job_url"
    jobs = settings.filter(RUNNABLE).selectExpr("job", job_url)
    listing_url = (
        f"job_url || '{_API_PATH}' || IF(known, '', '{_ALL_BUILDS_QUERY}') AS url"
    )
    listing_requests = jobs.join(_get_known_jobs(history), "job", "left").selectExpr(
        "job", "bigint(NULL) AS number", listing_url
    )

    completed = history.selectExpr(*BUILD_KEY).union(
        filter_finished_builds(details).selectExpr(*BUILD_KEY)
    )
    pending = salted_join(
        find_new_builds(get_listed_builds(listings, history), completed),
        jobs,
        ["job"],
        "number",
    )
    return listing_requests.union(
        pending.selectExpr(
            "job", "number", f"job_url || '/' || number || '{_API_PATH}'"
        )
    )


def ingest_decisions(
    listings: DataFrame,
    details: DataFrame,
    history: DataFrame,
    rules: RecordRules = GATED_BUILDS,
) -> DataFrame:
    """Return the reason each listed build is or is not ingested, along with its fetch count."""
    trigger_condition = "true" if rules.keep_manual else HAS_QUEUE
    fetch_counts = summarize(
        extract_build_params(details, rules),
        BUILD_KEY_COLUMNS,
        fetches="count(DISTINCT fetch_id)",
        finished=f"count_if({FINISHED})",
        triggered=f"count_if({FINISHED} AND {trigger_condition})",
        storable=f"count_if({FINISHED} AND {trigger_condition} AND {HAS_TIMESTAMP})",
    )
    stored = get_build_keys(history).selectExpr("*", "true AS stored")
    decision = """CASE
        WHEN stored THEN 'stored'
        WHEN fetches IS NULL THEN 'awaiting_detail'
        WHEN finished = 0 THEN 'unfinished'
        WHEN triggered = 0 THEN 'no_queue'
        WHEN storable = 0 THEN 'no_timestamp'
        ELSE 'new' END"""
    joined = join_builds(
        join_builds(get_listed_builds(listings, history), stored, "left"),
        fetch_counts,
        "left",
    )
    return joined.selectExpr(
        *BUILD_KEY, f"{decision} AS decision", "coalesce(fetches, 0) AS fetches"
    )


def _get_known_jobs(history: DataFrame) -> DataFrame:
    return history.selectExpr("job", "true AS known").distinct()
