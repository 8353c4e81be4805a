"""Detect branch breakages and the changes that may have caused them."""

from pyspark.sql import DataFrame

from buildtally.functions.builds import (
    SUCCEEDED_OR_FAILED,
    FAILED,
    HAS_CHANGE,
    SUCCEEDED,
)
from buildtally.functions.clock import HOUR, to_seconds
from buildtally.functions.literals import text
from buildtally.operators.changes import change_lead_time
from buildtally.operators.frames import with_columns, drop_nulls, summarize
from buildtally.operators.joins import salted_join
from buildtally.operators.ordered import running_max, running_sums
from buildtally.workspace import checkpoint

# Queues that build merged code.
_IS_POST_MERGE = "queue IN ('post', 'periodic')"
_BRANCH_KEYS = ["project", "branch"]


def find_breakages(builds: DataFrame) -> DataFrame:
    """Find post-merge failures that directly follow a post-merge success for the same job and branch."""
    post_merge = with_columns(
        builds.filter(f"{SUCCEEDED_OR_FAILED} AND {_IS_POST_MERGE}"),
        second=to_seconds("start_time"),
    )
    build_struct = f"struct(start_time, number, {SUCCEEDED} AS passed)"
    with_previous = running_max(
        post_merge,
        ["job", *_BRANCH_KEYS],
        "second",
        build_struct,
        "previous",
        HOUR,
        ties="start_time, number",
    )
    last_good_exprs = (
        "previous.number AS good_number",
        "previous.start_time AS good_at",
    )
    breakages = with_previous.filter(f"{FAILED} AND previous.passed")
    return breakages.selectExpr(
        "job", "number", *_BRANCH_KEYS, "start_time AS broken_at", *last_good_exprs
    )


def breakage_suspects(builds: DataFrame, gate_queue: str = "gate") -> DataFrame:
    """For each breakage, summarize the changes that passed its branch's gate in the interval (`good_at`, `broken_at`].

    To avoid a range join between breakages and changes, a running count of passed changes per branch is looked
    up at both ends of the interval. The difference is the number of `suspects`, and the two counts identify the
    first and last suspect.
    """
    is_gate_build = f"queue = {text(gate_queue)} AND {HAS_CHANGE}"
    builds = checkpoint(
        builds.filter(f"{is_gate_build} OR {_IS_POST_MERGE}").drop(
            "change_url", "agent"
        )
    )
    passed_changes = drop_nulls(
        change_lead_time(builds.filter(is_gate_build), gate_queue), ["passed_at"]
    )
    change_branches = (
        drop_nulls(builds.filter(is_gate_build), _BRANCH_KEYS)
        .selectExpr("change_id", *_BRANCH_KEYS)
        .distinct()
    )
    merge_events = change_branches.join(passed_changes, "change_id").selectExpr(
        *_BRANCH_KEYS, "passed_at AS at", "change_id", "1 AS changes"
    )
    boundary_events = find_breakages(builds).selectExpr(
        *_BRANCH_KEYS,
        "explode(array(good_at, broken_at)) AS at",
        "struct(*) AS breakage",
        "0 AS changes",
    )
    events = checkpoint(
        with_columns(
            merge_events.unionByName(boundary_events, allowMissingColumns=True),
            second=to_seconds("at"),
        )
    )
    running_counts = checkpoint(
        running_sums(
            events,
            _BRANCH_KEYS,
            "second",
            ["changes"],
            HOUR,
            ties="at, change_id NULLS LAST",
        )
    )

    suspect_ranges = summarize(
        running_counts.filter("changes = 0"),
        ["breakage"],
        low="min(changes_so_far)",
        high="max(changes_so_far)",
    )
    breakages = suspect_ranges.selectExpr(
        "breakage.*", "high - low AS suspects", "low + 1 AS first", "high AS last"
    )
    for bound in ("first", "last"):
        change_lookup = running_counts.filter("changes = 1").selectExpr(
            *_BRANCH_KEYS, f"changes_so_far AS {bound}", f"change_id AS {bound}_id"
        )
        breakages = salted_join(
            breakages,
            change_lookup,
            [*_BRANCH_KEYS, bound],
            "job, number",
            "left",
            salts=1,
        )
    suspect_exprs = (
        f"IF(suspects > 0, {bound}_id, NULL) AS {bound}_suspect"
        for bound in ("first", "last")
    )
    return breakages.selectExpr(
        "job",
        "number",
        *_BRANCH_KEYS,
        "broken_at",
        "good_number",
        "good_at",
        "suspects",
        *suspect_exprs,
    )
