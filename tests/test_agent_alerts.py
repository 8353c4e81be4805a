"""Tests for agent alerts, whose candidate windows are prefiltered on failures."""

from buildtally.operators.agents import detect_agent_alerts
from buildtally.streaming.landing import backfill
from buildtally.streaming.restating import LiveAgentAlerts
from tests.support import to_datetime, make_history_df, record, rows, write_tables


def test_successes_at_window_boundaries_count_against_alert(spark):
    failures = [
        record(n, "FAILURE", "2025-10-29 10:30", job=job) for n, job in enumerate("xxy")
    ]
    successes = [
        record(n, start=f"2025-10-29 {time}", job=time)
        for time in ("06:59", "15:00")
        for n in range(3)
    ]
    alerts_df = detect_agent_alerts(
        make_history_df(
            spark, [*failures, *successes, record(9, start="2025-10-29 14:00")]
        ),
        ["agent"],
    )
    assert rows(alerts_df) == [
        ("a", to_datetime(f"2025-10-29 0{hour}:00"), int(hour == 9), 3, 2)
        for hour in (7, 8, 9)
    ]


def test_agents_without_alerts_are_not_written_to_table(spark, tmp_path):
    builds = [record(n, "FAILURE") for n in range(3)] + [
        record(n, agent=f"well-{n}") for n in range(3, 40)
    ]
    job = LiveAgentAlerts(spark, f"{tmp_path}/out")
    alerts_df = backfill(
        job,
        write_tables(tmp_path / "in", build_history=builds),
        "build_history",
        min_batches=1,
    )
    assert rows(alerts_df, "agent", "failure") == [("a", 3)] * 6
    assert rows(job.table.changes(), "agent") == [("a",)]
