"""Metrics for changes under review, aggregated across all the jobs that test them."""

from pyspark.sql import DataFrame

from buildtally.functions.builds import (
    SUCCEEDED_OR_FAILED,
    FAILED,
    HAS_CHANGE,
    SUCCEEDED,
)
from buildtally.functions.clock import EPOCH, seconds_between, bucket_index
from buildtally.functions.literals import text
from buildtally.operators.frames import (
    with_columns,
    top_n_per_group,
    summarize,
    sum_exprs,
)
from buildtally.operators.intervals import assign_burst_ids
from buildtally.operators.joins import salted_join
from buildtally.workspace import checkpoint

_JOBS_PER_TILE = 256


def change_lead_time(builds: DataFrame, gate_queue: str = "gate") -> DataFrame:
    """Compute each change's build cost and its lead time from first build until every job's last gate build passed."""
    attempt_struct = f"struct(start_time, number, {SUCCEEDED} AS passed, end_time)"
    per_job = summarize(
        builds.filter(HAS_CHANGE),
        ["change_id", "job"],
        builds="count(*)",
        failures=f"count_if({FAILED})",
        machine_sec="sum(duration_sec)",
        first_start="min(start_time)",
        last_attempt=f"max(IF(queue = {text(gate_queue)}, {attempt_struct}, NULL))",
    )
    per_change = summarize(
        per_job,
        ["change_id"],
        builds="sum(builds)",
        jobs="count(*)",
        **sum_exprs("failures", "machine_sec"),
        first_start="min(first_start)",
        passed_at="IF(bool_and(last_attempt.passed), max(last_attempt.end_time), NULL)",
    )
    return with_columns(
        per_change, lead_sec=seconds_between("first_start", "passed_at")
    )


def change_rounds(builds: DataFrame, pause_sec: int = 600) -> DataFrame:
    """Sessionize builds into test rounds per change and queue, with at most `pause_sec` between consecutive starts."""
    keys = ["change_id", "queue"]
    slot_stats = summarize(
        builds.filter(HAS_CHANGE),
        [*keys, f"{bucket_index('start_time', pause_sec)} AS slot"],
        builds="count(*)",
        first_start="min(start_time)",
        last_start="max(start_time)",
        passed=f"bool_and({SUCCEEDED})",
        closer=f"min(struct({EPOCH} - end_time AS latest_first, job, end_time))",
    )
    return summarize(
        assign_burst_ids(slot_stats, keys, pause_sec),
        [*keys, "int(burst) AS round_no"],
        builds="sum(builds)",
        started_at="min(first_start)",
        ended_at="min(closer).end_time",
        passed="bool_and(passed)",
        last_job="min(closer).job",
    )


def job_cofailures(builds: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find pairs of jobs that both failed on at least `min_shared` of the same changes.

    This is an exact set-overlap join with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Candidate
    pairs are generated from rare failures only, then verified by probing from the job with fewer changes.
    """
    runs = checkpoint(
        summarize(
            builds.filter(f"{SUCCEEDED_OR_FAILED} AND {HAS_CHANGE}"),
            ["job", "change_id"],
            failed=f"bool_or({FAILED})",
        )
    )
    candidates = _candidate_pairs(checkpoint(_prefix_filter_failures(runs, min_shared)))
    candidate_runs = salted_join(runs, candidates, ["job"], "change_id")
    other_runs = runs.selectExpr("job AS other", "change_id", "failed AS other_failed")
    pair_counts = summarize(
        candidate_runs.join(other_runs, ["other", "change_id"]),
        ["least(job, other) AS job_a", "greatest(job, other) AS job_b"],
        both_ran="count(*)",
        failed_a="count_if(IF(job < other, failed, other_failed))",
        failed_b="count_if(IF(job < other, other_failed, failed))",
        both_failed="count_if(failed AND other_failed)",
    )
    jaccard_expr = "both_failed / (failed_a + failed_b - both_failed)"
    return with_columns(
        pair_counts.filter(f"both_failed >= {min_shared:d}"), overlap=jaccard_expr
    )


def _prefix_filter_failures(runs: DataFrame, min_shared: int) -> DataFrame:
    """Return each job's failures, excluding its `min_shared - 1` changes with the most failing jobs.

    Two jobs with `min_shared` failures in common still share at least one remaining failure, while a change
    that failed nearly every job generates no candidate pairs on its own.
    """
    failures = runs.filter("failed").drop("failed")
    failed_job_counts = summarize(failures, ["change_id"], crowd="count(*)").filter(
        "crowd > 1"
    )
    shared_failures = checkpoint(
        salted_join(failures, failed_job_counts, ["change_id"], "job")
    )
    most_common = top_n_per_group(
        shared_failures, ["job"], "crowd DESC, change_id DESC", min_shared
    )
    prefix_bounds = summarize(
        most_common,
        ["job"],
        found="count(*)",
        widest_kept="min(struct(crowd, change_id))",
    )
    eligible_jobs = prefix_bounds.filter(f"found = {min_shared:d}").join(
        summarize(runs, ["job"], changes="count(*)"), "job"
    )
    return salted_join(shared_failures, eligible_jobs, ["job"], "change_id").filter(
        "struct(crowd, change_id) <= widest_kept"
    )


def _candidate_pairs(failures: DataFrame) -> DataFrame:
    """Return distinct job pairs that share a failure, with the less active one as `job`. Skewed changes are salted."""
    num_tiles = f"(crowd div {_JOBS_PER_TILE} + 1)"
    left = failures.selectExpr(
        "change_id", f"pmod(hash(job), {num_tiles}) AS tile", "job", "changes"
    )
    right = failures.selectExpr(
        "change_id",
        f"explode(sequence(0, {num_tiles} - 1)) AS tile",
        "job AS other",
        "changes AS other_changes",
    )
    pairs = left.join(right, ["change_id", "tile"])
    ordered_pairs = pairs.filter(
        "changes < other_changes OR (changes = other_changes AND job < other)"
    )
    return ordered_pairs.selectExpr("job", "other").distinct()
