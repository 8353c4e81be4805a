"""Tests for broken job detection when multiple jobs share a state entry."""

from buildtally.plans.streams import stream_broken_jobs
from buildtally.streaming import changes
from tests.support import to_datetime, record, rows, write_tables


def test_last_success_is_tracked_per_job_in_shared_state_entry(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "STATE_ENTRIES", 1)
    results_by_job = {
        "never": "FF",
        "recovered": "FFFFS",
        "relapsed": "FSFF",
        "rewritten": "SFS",
    }
    builds = [
        record(
            day, "SUCCESS" if result == "S" else "FAILURE", f"2025-10-0{day}", job=job
        )
        for job, results in results_by_job.items()
        for day, result in enumerate(results, 1)
    ]
    data_dir = write_tables(
        tmp_path / "in", build_history=[*builds, record(3, "ABORTED", job="rewritten")]
    )
    assert rows(stream_broken_jobs(spark, data_dir, f"{tmp_path}/out")) == [
        ("never", 2, to_datetime("2025-10-01"), None),
        ("relapsed", 2, to_datetime("2025-10-03"), 2),
        ("rewritten", 1, to_datetime("2025-10-02"), 1),
    ]
    assert spark.read.load(f"{tmp_path}/out/_stream", "statestore").count() == 1
