"""Tests for check job selection against an in-memory greedy set cover."""

import random
import time
from fractions import Fraction

import pytest

from buildtally.operators import selection
from buildtally.operators.selection import CATCHES_PER_TASK, check_job_selection
from buildtally.sources.tables import read_builds
from tests.support import (
    make_history_df,
    sort_rows,
    record,
    rows,
    read_stored_builds,
    write_tables,
)


def reference_selection(builds):
    checks = builds[(builds.queue == "check") & (builds.change_id.fillna("") != "")]
    for project, group in checks.groupby("project"):
        costs, picks = group.groupby("job").duration_sec.sum().to_dict(), {}
        failed_changes = {
            job: set(group.change_id[(group.job == job) & (group.result == "FAILURE")])
            for job in costs
        }
        uncovered = set().union(*failed_changes.values())
        while uncovered:
            gains = {
                job: len(changes & uncovered) for job, changes in failed_changes.items()
            }
            _, best_job = min(
                (Fraction(costs[job], gain), job) for job, gain in gains.items() if gain
            )
            picks[best_job] = len(picks) + 1, gains[best_job]
            uncovered -= failed_changes[best_job]
        yield from (
            (
                project,
                job,
                costs[job],
                len(failed_changes[job]),
                *picks.get(job, (None, 0)),
            )
            for job in costs
        )


@pytest.mark.parametrize(
    ("tables", "catches_per_task"), [("sample_dir", CATCHES_PER_TASK), ("odd_dir", 15)]
)
def test_single_task_and_distributed_selection_match_reference(
    spark, request, tables, catches_per_task
):
    input_dir = request.getfixturevalue(tables)
    selected_df = check_job_selection(
        read_builds(spark, input_dir), catches_per_task=catches_per_task
    )
    assert rows(selected_df) == sort_rows(
        reference_selection(read_stored_builds(input_dir))
    )


def test_selection_scales_to_project_with_many_jobs(spark):
    job_count = 30_000
    builds = spark.range(job_count).selectExpr(
        "'p' AS project",
        "string(id) AS job",
        "string(id) AS change_id",
        "'check' AS queue",
        "'FAILURE' AS result",
        "id + 1 AS duration_sec",
    )
    start_time = time.monotonic()
    assert (
        check_job_selection(builds)
        .filter("pick = machine_sec AND newly_caught = 1")
        .count()
        == job_count
    )
    assert time.monotonic() - start_time < 180


def test_jobs_with_disjoint_changes_are_selected_in_one_pass(spark, monkeypatch):
    calls, next_picks = [], selection._next_picks
    monkeypatch.setattr(
        selection, "_next_picks", lambda *args: calls.append(args) or next_picks(*args)
    )
    builds = [
        record(1, "FAILURE", seconds=9 - n, job=f"j{n}", project="p", change_id=str(n))
        for n in range(6)
    ]
    selected_df = check_job_selection(
        make_history_df(spark, builds), catches_per_task=1
    )
    assert rows(selected_df, "job", "pick") == [(f"j{n}", 6 - n) for n in range(6)]
    assert len(calls) == 1


@pytest.mark.parametrize("catches_per_task", [CATCHES_PER_TASK, 20])
def test_ties_and_non_positive_costs_preserve_greedy_order(
    spark, tmp_path, catches_per_task
):
    rng = random.Random(3)
    builds = [
        record(
            change,
            "FAILURE",
            seconds=seconds,
            job=f"j{job}",
            project="p",
            change_id=str(change),
        )
        for job, seconds in enumerate([-2, -3, 0, 0, *[1, 2, 3] * 5])
        for change in rng.sample(range(24), rng.randint(1, 5))
    ]
    input_dir = write_tables(tmp_path, build_history=builds)
    selected_df = check_job_selection(
        read_builds(spark, input_dir), catches_per_task=catches_per_task
    )
    assert rows(selected_df) == sort_rows(
        reference_selection(read_stored_builds(input_dir))
    )
