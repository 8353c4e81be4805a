"""Transform the server's build detail responses into flat build records."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import floor_div
from buildtally.functions.builds import (
    FINISHED,
    HAS_QUEUE,
    HAS_TIMESTAMP,
    TIMESTAMPS_IN_RANGE,
    parameter_list,
    parameter_value,
)
from buildtally.functions.clock import try_to_local_time
from buildtally.functions.literals import text
from buildtally.operators.frames import with_columns
from buildtally.operators.history import join_builds, one_per_build
from buildtally.operators.ordered import running_max
from buildtally.schemas import BUILD_KEY, BUILD_RECORD
from buildtally.workspace import checkpoint

# Maps each record field to the build parameter that the gating system sets for it.
GATE_PARAMETERS = {
    "project": "ZUUL_PROJECT",
    "branch": "ZUUL_BRANCH",
    "change_id": "ZUUL_CHANGE",
    "queue": "ZUUL_PIPELINE",
}

_HAS_VALID_TIMES = (
    f"{TIMESTAMPS_IN_RANGE} AND start_time IS NOT NULL AND end_time IS NOT NULL"
)


@dataclass(frozen=True)
class RecordRules:
    """Settings that control how a collector parses builds into records.

    parameters: build parameter name for each of project, branch, change_id and queue.
    action_index: zero-based index of the action that holds the parameters; None searches all actions.
    keep_manual: also store builds that were not triggered by a queue.
    carry_project: forward-fill a missing project from the job's preceding finished build.
    time_zone: time zone in which local timestamps are stored.
    url_prefix: prefix prepended to a change ID to form its review URL.
    """

    parameters: Mapping[str, str] = field(default_factory=GATE_PARAMETERS.copy)
    action_index: int | None = 1
    keep_manual: bool = False
    carry_project: bool = False
    time_zone: str = "UTC"
    url_prefix: str = "https://review.example.org/"

    def now(self) -> datetime:
        """Return the current time in the collector's time zone as a naive datetime."""
        return datetime.now(ZoneInfo(self.time_zone)).replace(
            tzinfo=None, microsecond=0
        )


GATED_BUILDS = RecordRules()
ALL_TRIGGERS = RecordRules(action_index=None, keep_manual=True)


def filter_finished_builds(details: DataFrame) -> DataFrame:
    """Return fetches of finished builds, which have a result and a nonzero duration."""
    return details.filter(FINISHED)


def filter_timed_builds(details: DataFrame) -> DataFrame:
    """Return fetches of finished builds that have a start timestamp."""
    return details.filter(f"{FINISHED} AND {HAS_TIMESTAMP}")


def extract_build_params(
    details: DataFrame, rules: RecordRules = GATED_BUILDS
) -> DataFrame:
    """Extract the configured build parameters into columns and drop the large `actions` column."""
    with_params = with_columns(details, _entries=parameter_list(rules.action_index))
    param_exprs = {
        column: parameter_value("_entries", name)
        for column, name in rules.parameters.items()
    }
    return with_columns(with_params, **param_exprs).drop("actions", "_entries")


def filter_queued_builds(fetches: DataFrame) -> DataFrame:
    """Return fetches of builds triggered by a queue rather than manually."""
    return fetches.filter(HAS_QUEUE)


def with_build_times(fetches: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add `start_time`, `end_time` and `duration_sec`, each independently rounded down to whole seconds.

    Timestamps outside the years 1 to 9999 in `time_zone` become null.
    """
    return with_columns(
        fetches,
        start_time=try_to_local_time("timestamp_ms", time_zone),
        end_time=try_to_local_time("try_add(timestamp_ms, duration_ms)", time_zone),
        duration_sec=floor_div("duration_ms", 1000),
    )


def with_change_url(
    fetches: DataFrame, url_prefix: str = GATED_BUILDS.url_prefix
) -> DataFrame:
    """Add `change_url`, the link to the change under review, or null if `change_id` is null."""
    return with_columns(fetches, change_url=f"concat({text(url_prefix)}, change_id)")


def carry_project(
    details: DataFrame, rules: RecordRules = GATED_BUILDS, order_by: str = "number"
) -> DataFrame:
    """Return each build's first finished fetch, forward-filling missing projects within each job.

    `from_number` is the build that supplied the project. `order_by` is an integer SQL expression that sets the fill
    order, such as `-number` for a server that lists its newest builds first. Nulls sort as 0; build number breaks ties.
    """
    builds = checkpoint(
        one_per_build(
            extract_build_params(filter_finished_builds(details), rules), "fetch_id"
        )
    )
    with_position = with_columns(builds, _position=f"coalesce(bigint({order_by}), 0L)")
    with_own_project = with_columns(
        with_position,
        _own="IF(project IS NULL, NULL, struct(_position, number, project))",
    )
    with_prior_project = running_max(
        with_own_project, ["job"], "_position", "_own", "_earlier", ties="number"
    ).drop("_position")
    source = "coalesce(_own, _earlier)"
    return with_columns(
        with_prior_project, project=f"{source}.project", from_number=f"{source}.number"
    ).drop("_own", "_earlier")


def get_record_candidates(
    details: DataFrame, rules: RecordRules = GATED_BUILDS
) -> DataFrame:
    """Return all fetches eligible to become records, with the record columns added."""
    fetches = filter_timed_builds(_with_record_columns(details, rules))
    return fetches if rules.keep_manual else filter_queued_builds(fetches)


def get_storable_fetches(
    details: DataFrame, rules: RecordRules = GATED_BUILDS
) -> DataFrame:
    """Return the rows of `get_record_candidates` whose timestamps can be stored in the build history."""
    return get_record_candidates(details, rules).filter(_HAS_VALID_TIMES)


def validate_fetches(
    details: DataFrame, rules: RecordRules = GATED_BUILDS
) -> DataFrame:
    """Add the record columns and a rejection `reason` to every fetch. The reason is null for storable fetches."""
    reason = f"""CASE
        WHEN NOT {FINISHED} THEN 'unfinished'
        WHEN NOT ({HAS_TIMESTAMP}) THEN 'no_timestamp'
        WHEN ({_HAS_VALID_TIMES}) IS NOT TRUE THEN 'time_out_of_range'
        WHEN ({HAS_QUEUE} OR {rules.keep_manual}) IS NOT TRUE THEN 'no_queue' END"""
    return with_columns(_with_record_columns(details, rules), reason=reason)


def get_rejected_fetches(
    details: DataFrame, rules: RecordRules = GATED_BUILDS
) -> DataFrame:
    """Return the finished fetches that fail validation, with the rejection `reason`."""
    return validate_fetches(filter_finished_builds(details), rules).filter(
        "reason IS NOT NULL"
    )


def build_records(details: DataFrame, rules: RecordRules = GATED_BUILDS) -> DataFrame:
    """Return one record per build from its first storable fetch, ignoring fetches made while it was running.

    Use `get_rejected_fetches` to find the finished fetches that fail validation.
    """
    return one_per_build(get_storable_fetches(details, rules), "fetch_id").selectExpr(
        *BUILD_RECORD
    )


def get_fetched_records(
    details: DataFrame, rules: RecordRules = GATED_BUILDS
) -> DataFrame:
    """Like `build_records`, but for read-only callers: keep builds with out-of-range timestamps and null those values."""
    return one_per_build(get_record_candidates(details, rules), "fetch_id").selectExpr(
        *BUILD_RECORD
    )


def _with_record_columns(details: DataFrame, rules: RecordRules) -> DataFrame:
    fetches = with_columns(extract_build_params(details, rules), agent="built_on")
    if rules.carry_project:
        filled_projects = carry_project(details, rules).selectExpr(
            *BUILD_KEY, "project AS _carried"
        )
        fetches = with_columns(
            join_builds(fetches, filled_projects, "left"),
            project="coalesce(project, _carried)",
        ).drop("_carried")
    return with_change_url(with_build_times(fetches, rules.time_zone), rules.url_prefix)
