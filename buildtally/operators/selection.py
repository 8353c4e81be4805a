"""Select each project's most cost-effective check jobs using greedy weighted set cover (Chvatal, 1979).

Changes caught by the same set of jobs are interchangeable, so they are first counted per job set, or *pattern*.
Projects too large for one task run distributed passes, selecting many jobs per pass, until the uncovered patterns fit.
"""

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import floor_div
from buildtally.functions.builds import FAILED, HAS_CHANGE
from buildtally.functions.literals import text
from buildtally.operators.frames import (
    with_columns,
    empty_frame,
    over,
    summarize,
    sum_exprs,
)
from buildtally.operators.joins import salted_join
from buildtally.schemas import to_ddl
from buildtally.workspace import checkpoint

CATCHES_PER_TASK = 2_000_000
_JOB = ["project", "job"]
_PICK = {
    "project": "string",
    "job": "string",
    "turn": "bigint",
    "newly_caught": "bigint",
}

# Sort by cost ratio (machine time per uncovered change), then name. 18 decimal places distinguish any two ratios.
_DECIMALS = f"CAST(pmod(machine_sec, newly_caught) AS DECIMAL(18)) * {10**18}BD div newly_caught"
_OFFER = f"struct({floor_div('machine_sec', 'newly_caught')} AS whole, {_DECIMALS} AS decimals, job)"


def check_job_selection(
    builds: DataFrame, queue: str = "check", catches_per_task: int = CATCHES_PER_TASK
) -> DataFrame:
    """Return `machine_sec`, failing changes `caught`, selection order (`pick`) and `newly_caught` per project and job.

    Each step selects the job with the lowest machine time per uncovered change, breaking ties by job name.
    Unselected jobs catch only changes that the selected jobs already cover.
    """
    check_builds = builds.filter(
        f"queue = {text(queue)} AND project IS NOT NULL AND {HAS_CHANGE}"
    )
    runs = summarize(
        check_builds,
        [*_JOB, "change_id"],
        machine_sec="sum(duration_sec)",
        caught=f"bigint(any({FAILED}))",
    )
    runs = checkpoint(runs)
    jobs = summarize(runs, _JOB, **sum_exprs("machine_sec", "caught"))
    failed_runs = salted_join(
        runs.filter("caught = 1").selectExpr(*_JOB, "change_id"),
        jobs,
        _JOB,
        "change_id",
    )
    changes = summarize(
        failed_runs,
        ["project", "change_id"],
        jobs="sort_array(collect_list(struct(job, machine_sec)))",
    )
    patterns = summarize(changes, ["project", "jobs"], changes="count(*)")
    patterns = checkpoint(
        with_columns(patterns, pattern="monotonically_increasing_id()")
    )

    selected = empty_frame(builds.sparkSession, _PICK)
    iteration = 0
    while not (
        large_projects := checkpoint(_find_large_projects(patterns, catches_per_task))
    ).isEmpty():
        entries = salted_join(
            patterns, large_projects, ["project"], "pattern", "left_semi"
        )
        entries = entries.selectExpr("project", "pattern", "changes", "inline(jobs)")
        best_jobs = checkpoint(
            with_columns(_next_picks(entries), turn=f"{iteration}L").selectExpr(*_PICK)
        )
        covered = salted_join(entries, best_jobs, _JOB, "pattern", "left_semi")
        patterns = checkpoint(
            patterns.join(covered.select("pattern"), "pattern", "left_anti")
        )
        selected = checkpoint(selected.union(best_jobs))
        iteration = iteration + 1
    selection = jobs.join(
        selected.union(_finish_greedy_selection(patterns, iteration)), _JOB, "left"
    )
    # Cost ratios only rise as changes are covered, so they give the selection order. Negative ones fall, so use `turn`.
    scored = with_columns(
        selection,
        offer=f"IF(turn IS NULL, NULL, {_OFFER})",
        unpicked="IF(turn IS NULL, job, NULL)",
    )
    rank_expr = f"row_number() {over(['project', 'unpicked'], 'IF(machine_sec < 0, turn, NULL) NULLS LAST, offer')}"
    return scored.selectExpr(
        *jobs.columns,
        f"IF(turn IS NULL, NULL, {rank_expr}) AS pick",
        "coalesce(newly_caught, 0) AS newly_caught",
    )


def _find_large_projects(patterns: DataFrame, catches_per_task: int) -> DataFrame:
    return summarize(patterns, ["project"], catches="sum(size(jobs))").filter(
        f"catches > {catches_per_task:d}"
    )


def _next_picks(entries: DataFrame) -> DataFrame:
    """Select the jobs that have the lowest cost ratio for every uncovered change they catch.

    The ratios of competing jobs can only increase, so sequential selection would assign the same changes. This does
    not hold for jobs with negative machine time, so only the best of those is selected per project.
    """
    candidates = summarize(
        entries, [*_JOB, "machine_sec"], newly_caught="sum(changes)", catches="count(*)"
    )
    candidates = checkpoint(with_columns(candidates, offer=_OFFER))
    scored_entries = salted_join(
        entries, candidates.select(*_JOB, "offer"), _JOB, "pattern"
    )
    best_per_pattern = summarize(
        scored_entries, ["project", "pattern"], job="min(offer).job"
    )
    best_jobs = candidates.join(
        summarize(best_per_pattern, _JOB, catches="count(*)"), [*_JOB, "catches"]
    )
    best_negative = summarize(
        candidates.filter("machine_sec < 0"),
        ["project"],
        job="min(offer).job",
        newly_caught="min_by(newly_caught, offer)",
    )
    return (
        best_jobs.filter("machine_sec >= 0 OR machine_sec IS NULL")
        .select(*best_negative.columns)
        .union(best_negative)
    )


def _finish_greedy_selection(patterns: DataFrame, start_iteration: int) -> DataFrame:
    """Finish each project's selection in one task using a min-heap, rescoring only the affected jobs at each step."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def solve_set_cover(table: pa.Table) -> pa.Table:
        def group_with_offsets(
            values: np.ndarray, groups: np.ndarray
        ) -> tuple[list[int], list[int]]:
            return values[np.argsort(groups, kind="stable")].tolist(), [
                0,
                *np.bincount(groups).cumsum().tolist(),
            ]

        def make_heap_entry(job: int) -> tuple[int, str, int, int]:
            return costs[job] * scale // gains[job], job_names[job], job, gains[job]

        entries = pc.list_flatten(table["jobs"])
        pattern_ids = pc.list_parent_indices(table["jobs"]).to_numpy()
        job_array, seconds = entries.combine_chunks().flatten()
        job_array = job_array.dictionary_encode()
        job_names = job_array.dictionary.to_pylist()
        job_ids = job_array.indices.to_numpy()
        weights = table["changes"].to_numpy()
        costs = seconds.take(np.unique(job_ids, return_index=True)[1]).to_pylist()
        gains = np.bincount(job_ids, weights[pattern_ids]).astype(np.int64).tolist()
        uncovered = weights.tolist()
        (job_patterns, job_offsets), (pattern_jobs, pattern_offsets) = (
            group_with_offsets(pattern_ids, job_ids),
            group_with_offsets(job_ids, pattern_ids),
        )
        # Distinct cost ratios differ by at least 1 / (gain_a * gain_b), so the scaled integers preserve their order.
        scale = max(gains) ** 2
        heapify(heap := [make_heap_entry(job) for job in range(len(job_names))])
        project = table["project"][0].as_py()
        selected = []
        while heap:
            *_, best_job, gain = heappop(heap)
            if gain != gains[best_job]:
                continue
            selected.append(
                (project, job_names[best_job], start_iteration + len(selected), gain)
            )
            affected_jobs = set()
            for pattern in job_patterns[
                job_offsets[best_job] : job_offsets[best_job + 1]
            ]:
                if newly_covered := uncovered[pattern]:
                    uncovered[pattern] = 0
                    for job in pattern_jobs[
                        pattern_offsets[pattern] : pattern_offsets[pattern + 1]
                    ]:
                        gains[job] -= newly_covered
                        affected_jobs.add(job)
            for job in affected_jobs:
                if gains[job]:
                    heappush(heap, make_heap_entry(job))
        return pa.table(dict(zip(_PICK, zip(*selected))))

    return patterns.groupBy("project").applyInArrow(solve_set_cover, to_ddl(_PICK))
