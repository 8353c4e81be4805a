"""Build agent metrics across all jobs. Builds without an agent are excluded."""

from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import exact_percent
from buildtally.functions.builds import (
    SUCCEEDED_OR_FAILED,
    FAILED,
    HAS_AGENT,
    KNOWN_RESULT,
    SUCCEEDED,
)
from buildtally.functions.clock import HOUR, to_date, from_seconds, bucket_index
from buildtally.operators.components import connected_components, with_component
from buildtally.operators.frames import with_columns, summarize, sum_exprs
from buildtally.operators.joins import salted_join, bitmap_filter
from buildtally.operators.percentiles import percentile, rank_histogram
from buildtally.operators.stats import OUTCOMES
from buildtally.workspace import checkpoint


def fleet_agent_daily(builds: DataFrame) -> DataFrame:
    """Compute job count, outcome counts, failure rate and exact p90 successful-build duration per agent and day."""
    keys = ["agent", "day"]
    builds_with_day = with_columns(
        builds.filter(f"{KNOWN_RESULT} AND {HAS_AGENT}"), day=to_date("start_time")
    )
    build_counts = summarize(
        builds_with_day, [*keys, "job", "duration_sec", "result"], builds="count(*)"
    )
    outcome_exprs = {
        name: f"sum(IF({condition}, builds, 0))" for name, condition in OUTCOMES.items()
    }
    daily_counts = summarize(
        build_counts, keys, jobs="count(DISTINCT job)", **outcome_exprs
    )
    histogram = summarize(
        build_counts, [*keys, "duration_sec"], success=outcome_exprs["success"]
    )
    ranked_histogram = rank_histogram(histogram, keys, "duration_sec", "success")
    daily_p90 = summarize(
        ranked_histogram, keys, p90_sec=percentile("duration_sec", 90)
    )
    return with_columns(
        daily_counts, failure_pct=exact_percent("failure", "success + failure")
    ).join(daily_p90, keys)


def agent_failure_excess(builds: DataFrame) -> DataFrame:
    """Compare each agent's failures with the count `expected` from the same jobs' failure rates on other agents."""
    job_agent_counts = checkpoint(
        summarize(
            builds.filter(f"{SUCCEEDED_OR_FAILED} AND {HAS_AGENT}"),
            ["job", "agent"],
            builds="count(*)",
            failures=f"count_if({FAILED})",
        )
    )
    job_totals = summarize(
        job_agent_counts,
        ["job"],
        job_builds="sum(builds)",
        job_failures="sum(failures)",
    )
    comparable = salted_join(job_agent_counts, job_totals, ["job"], "agent").filter(
        "job_builds > builds"
    )
    expected_failures = (
        "sum(builds * ((job_failures - failures) / (job_builds - builds)))"
    )
    agent_totals = summarize(
        comparable,
        ["agent"],
        **sum_exprs("builds", "failures"),
        expected=expected_failures,
    )
    return with_columns(agent_totals, ratio="try_divide(failures, expected)")


def agent_pools(builds: DataFrame) -> DataFrame:
    """Group agents connected by shared jobs into pools, each named after the agent that sorts first.

    Each job's agents are linked to its first agent rather than pairwise, so the edge count grows linearly.
    """
    job_agents = checkpoint(
        builds.filter(HAS_AGENT).selectExpr("job", "agent").distinct()
    )
    edges = salted_join(
        job_agents,
        summarize(job_agents, ["job"], anchor="min(agent)"),
        ["job"],
        "agent",
    )
    components = connected_components(edges.selectExpr("agent AS a", "anchor AS b"))
    agents = summarize(edges, ["agent"], anchored_jobs="count_if(agent = anchor)")
    members = with_component(agents, "agent", components)
    pools = summarize(
        members,
        ["component"],
        pool="min(agent)",
        agents="count(*)",
        jobs="sum(anchored_jobs)",
    )
    return salted_join(members, pools, ["component"], "agent").selectExpr(
        "agent", "pool", "agents", "jobs"
    )


def agent_speed_factors(builds: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each agent's duration `factor`, controlling for job mix. A factor above 1 means slower.

    Fits log duration = job effect + agent effect by alternating least squares. Builds are scanned once, as the
    iterations need only a count and a sum for each (job, agent) pair.
    """
    valid_builds = builds.filter(f"{SUCCEEDED} AND {HAS_AGENT} AND duration_sec > 0")
    job_agent_stats = checkpoint(
        summarize(
            valid_builds,
            ["job", "agent"],
            builds="count(*)",
            log_sec="sum(ln(duration_sec))",
        )
    )

    def fit_effects(target_key: str, fixed_key: str, effects: DataFrame) -> DataFrame:
        joined = salted_join(
            job_agent_stats,
            effects.selectExpr(fixed_key, "effect"),
            [fixed_key],
            target_key,
        )
        return summarize(
            joined,
            [target_key],
            builds="sum(builds)",
            effect="sum(log_sec - builds * effect) / sum(builds)",
        )

    agent_effects = summarize(
        job_agent_stats, ["agent"], builds="sum(builds)", effect="0d"
    )
    for _ in range(iterations):
        agent_effects = checkpoint(
            fit_effects("agent", "job", fit_effects("job", "agent", agent_effects))
        )
    return agent_effects.selectExpr("agent", "builds", "exp(effect) AS factor")


def detect_agent_alerts(
    builds: DataFrame,
    keys: list[str],
    window_hours: int = 6,
    min_failures: int = 3,
    weight: str = "1L",
) -> DataFrame:
    """Find sliding windows of `window_hours`, advancing hourly, in which a group had more failures than successes.

    Each row represents `weight` builds. Few windows reach `min_failures`, so those are found first to avoid
    exploding and shuffling the successes from all other hours.
    """
    window_keys = [*keys, "first_hour"]
    window_starts = (
        f"explode(sequence(hour - {window_hours - 1:d}, hour)) AS first_hour"
    )
    builds_with_hour = with_columns(builds, hour=bucket_index("start_time", HOUR))
    failures = builds_with_hour.filter(f"{FAILED} AND {weight} <> 0").selectExpr(
        "*", window_starts
    )
    candidates = summarize(
        failures,
        window_keys,
        success="0L",
        failure=f"sum({weight})",
        failed_jobs="count(DISTINCT job)",
    )
    candidates = checkpoint(candidates.filter(f"failure >= {min_failures:d}"))
    candidate_hours = candidates.selectExpr(
        *keys,
        f"explode(sequence(first_hour, first_hour + {window_hours - 1:d})) AS hour",
    )
    successes = bitmap_filter(
        builds_with_hour.filter(SUCCEEDED), candidate_hours, [*keys, "hour"]
    )
    windows = summarize(
        candidates.union(
            successes.selectExpr(*keys, window_starts, weight, "0L", "0L")
        ),
        [*keys, f"{from_seconds(f'first_hour * {HOUR}')} AS window_start"],
        **sum_exprs("success", "failure", "failed_jobs"),
    )
    return windows.filter(f"failure >= {min_failures:d} AND failure > success")
