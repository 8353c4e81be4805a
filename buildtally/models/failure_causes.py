"""Attribute each build failure to the change, the agent, a broken job, or chance.

Any single cause can fail a build. Chance is the job's baseline failure rate in that queue. A candidate cause's
*hazard* is the failure rate among its other builds that would have passed at the baseline rate. Builds that
confound two causes are excluded: a change is evaluated on other jobs or time windows, a job's *shift* (a window
of a few hours) on other changes, and an agent on its builds outside that job's shift.
"""

from pyspark.sql import DataFrame

from buildtally.functions.builds import SUCCEEDED_OR_FAILED, FAILED
from buildtally.functions.clock import HOUR, bucket_index
from buildtally.operators.frames import with_columns, summarize
from buildtally.operators.joins import salted_join
from buildtally.workspace import checkpoint

CAUSES = ("chance", "change", "agent", "job")

# For each candidate cause: the grouping keys for its evidence, and the subgroup to exclude for a given failure.
_EVIDENCE_GROUPS = {
    "change": (["change_id"], "run"),
    "agent": (["agent"], "stint"),
    "job": (["job", "shift"], "run"),
}
_LEAVE_OUT_KEYS = {
    "run": ["job", "shift", "subject"],
    "stint": ["job", "shift", "agent"],
}

# Pseudocount of successful builds added to each candidate cause's observed builds.
_HAZARD_SMOOTHING = 2
_JOB_RATE_WEIGHT = 10


def attribute_failures(builds: DataFrame, shift_hours: int = 6) -> DataFrame:
    """Return each failed build's most likely `cause` and per-cause attribution shares, which sum to 1."""
    outcomes = checkpoint(
        builds.filter(SUCCEEDED_OR_FAILED).selectExpr(
            "job",
            "number",
            "start_time",
            "agent",
            "queue",
            "nullif(change_id, '') AS change_id",
            "IF(change_id <> '', 'change ' || change_id, 'build ' || number) AS subject",
            f"{bucket_index('start_time', shift_hours * HOUR)} AS shift",
            f"{FAILED} AS failed",
        )
    )
    with_baselines = checkpoint(
        salted_join(
            outcomes, _compute_baseline_rates(outcomes), ["job", "queue"], "number"
        ).drop("queue")
    )

    failures = with_baselines.filter("failed")
    for group_name, keys in _LEAVE_OUT_KEYS.items():
        failures = salted_join(
            failures,
            _aggregate_evidence(with_baselines, keys, group_name),
            keys,
            "number",
            "left",
            salts=1,
        )
    for candidate, (keys, _) in _EVIDENCE_GROUPS.items():
        failures = salted_join(
            failures,
            _aggregate_evidence(with_baselines, keys, candidate),
            keys,
            "number",
            "left",
        )

    hazards = {
        f"{candidate}_hazard": _hazard(candidate, excluded_group)
        for candidate, (_, excluded_group) in _EVIDENCE_GROUPS.items()
    }
    with_hazards = with_columns(failures, chance_hazard="chance", **hazards)
    total_hazard = " + ".join(f"{cause}_hazard" for cause in CAUSES)
    max_hazard = f"greatest({', '.join(f'{cause}_hazard' for cause in CAUSES)})"
    when_clauses = " ".join(f"WHEN {cause}_hazard THEN '{cause}'" for cause in CAUSES)
    return with_hazards.selectExpr(
        "job",
        "number",
        "start_time",
        "agent",
        "change_id",
        f"CASE {max_hazard} {when_clauses} END AS cause",
        *(f"{cause}_hazard / ({total_hazard}) AS {cause}_share" for cause in CAUSES),
    )


def _compute_baseline_rates(outcomes: DataFrame) -> DataFrame:
    """Compute the failure rate per job and queue, smoothing small samples towards the job's overall rate."""
    queue_counts = summarize(
        outcomes, ["job", "queue"], builds="count(*)", failures="count_if(failed)"
    )
    job_rate = "(sum(failures) OVER (PARTITION BY job) + 0.5d) / (sum(builds) OVER (PARTITION BY job) + 4)"
    baseline_rate = (
        f"(failures + {_JOB_RATE_WEIGHT} * {job_rate}) / (builds + {_JOB_RATE_WEIGHT})"
    )
    return queue_counts.selectExpr("job", "queue", f"{baseline_rate} AS chance")


def _aggregate_evidence(
    builds: DataFrame, keys: list[str], group_name: str
) -> DataFrame:
    evidence_struct = """struct(
        sum(double(failed) - chance) AS excess,
        sum(1 - chance) AS should_pass,
        sum(chance * (1 - chance)) AS variance)"""
    groups = summarize(
        builds,
        keys,
        accused="any(failed)",
        **{f"{group_name}_evidence": evidence_struct},
    )
    return groups.filter("accused").drop("accused")


def _hazard(candidate: str, excluded_group: str) -> str:
    """Build the hazard SQL expression, counting only failures beyond one standard deviation above the baseline."""
    excess, expected_passes, variance = (
        f"({candidate}_evidence.{field} - {excluded_group}_evidence.{field})"
        for field in ("excess", "should_pass", "variance")
    )
    return f"greatest(0, ({excess} - sqrt(abs({variance}))) / ({expected_passes} + {_HAZARD_SMOOTHING}))"
