"""Check each query's output schema and rows against small hand-computed cases, including ties and boundary values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from buildtally.plans.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    to_datetime,
    fetch,
    listing,
    parameters,
    record,
    rows,
    write_tables,
)

OK = "SUCCESS"
BAD = "FAILURE"
STOPPED = "ABORTED"
ODD = "UNSTABLE"
WEDNESDAY = date(2025, 10, 29)
METRICS = """success bigint, failure bigint, aborted bigint, total bigint, success_pct double, failure_pct double,
    duration_sec_min bigint, duration_sec_max bigint, duration_sec_avg double, success_duration_min_avg double,
    success_duration_min_90th double, success_duration_min_50th double"""
ONE_SUCCESS = (1, 0, 0, 1, 100.0, 0.0, 600, 600, 600.0, 10.0, 10.0, 10.0)


class Case(NamedTuple):
    columns: str
    tables: dict
    expected: list


def time_at_offset(seconds=0, days=0):
    """Return the timestamp at the given offset from 10:00 on WEDNESDAY."""
    return to_datetime("2025-10-29 10:00") + timedelta(days, seconds)


def day(days):
    return WEDNESDAY + timedelta(days)


def history(*records):
    return {"build_history": records}


def setting(job, range_hours=None, server="https://ci.example.net/"):
    return {"job": job, "server_url": server, "range_hours": range_hours}


def gate_record(number, change_id, duration_sec, result=OK, branch="main"):
    return record(
        number,
        result,
        time_at_offset(),
        duration_sec,
        "gate",
        queue="gate",
        change_id=change_id,
        project="p",
        branch=branch,
    )


def post_merge_record(number, result, offset_sec, queue="post"):
    return record(
        number,
        result,
        time_at_offset(offset_sec),
        queue=queue,
        project="p",
        branch="main",
    )


def check_record(job, change_id, duration_sec, result=BAD):
    return record(
        int(change_id),
        result,
        seconds=duration_sec,
        job=job,
        change_id=change_id,
        project="p",
    )


CASES = {
    "ingest_first_run": Case(
        """job string, number bigint, project string, branch string, change_id string, change_url string, result string,
        start_time timestamp_ntz, end_time timestamp_ntz, duration_sec bigint, agent string, queue string""",
        {
            "job_listings": [listing(latest=[2], every=[1, 3])],
            "build_details": [
                fetch(1, None),
                fetch(1, ODD, duration_ms=1999),
                fetch(1),
                fetch(2),
                fetch(3, actions=[]),
            ],
        },
        [
            (
                "job",
                1,
                None,
                None,
                None,
                None,
                ODD,
                time_at_offset(),
                time_at_offset(1),
                1,
                "a",
                "check",
            )
        ],
    ),
    "ingest_decisions": Case(
        "job string, number bigint, decision string, fetches bigint",
        {
            **history(record(1)),
            "job_listings": [listing(latest=range(1, 8), every=[8])],
            "build_details": [
                *[fetch(3, duration_ms=0)] * 2,
                fetch(4, actions=None, timestamp_ms=None),
                fetch(5, timestamp_ms=None),
                fetch(6, None),
                fetch(6),
                fetch(7, timestamp_ms=1_761_732_000_000_000),
            ],
        },
        [
            ("job", 1, "stored", 0),
            ("job", 2, "awaiting_detail", 0),
            ("job", 3, "unfinished", 1),
            ("job", 4, "no_queue", 1),
            ("job", 5, "no_timestamp", 1),
            ("job", 6, "new", 2),
            ("job", 7, "new", 1),
        ],
    ),
    "poll_requests": Case(
        "job string, number bigint, url string",
        {
            **history(record(1)),
            "job_settings": [setting("job"), setting("a b"), setting("off", server="")],
            "job_listings": [listing([1, 2, 3]), listing([1], job="off")],
            "build_details": [fetch(2), fetch(3, None)],
        },
        [
            (
                "a b",
                None,
                "https://ci.example.net/job/a%20b/api/json?tree=allBuilds[number]",
            ),
            ("job", 3, "https://ci.example.net/job/job/3/api/json"),
            ("job", None, "https://ci.example.net/job/job/api/json"),
        ],
    ),
    "job_stats_configured": Case(
        f"job string, bucket timestamp_ntz, {METRICS}",
        {
            "build_history": [
                record(1, start="2025-10-29 14:59", job="hourly"),
                record(2, start="2025-10-29 16:00", job="hourly"),
                *(
                    record(1, start="2025-10-30 09:30", job=job)
                    for job in ("daily", "unconfigured")
                ),
                *(
                    record(n, start=f"2025-10-{n} 23:00", job="default")
                    for n in (16, 17)
                ),
            ],
            "job_settings": [
                setting("hourly", 24),
                setting("daily", 25, server=None),
                setting("default"),
            ],
        },
        [
            ("daily", to_datetime("2025-10-30"), *ONE_SUCCESS),
            ("default", to_datetime("2025-10-17"), *ONE_SUCCESS),
            (
                "hourly",
                to_datetime("2025-10-29 15:00"),
                *(type(value)(0) for value in ONE_SUCCESS),
            ),
            ("hourly", to_datetime("2025-10-29 16:00"), *ONE_SUCCESS),
        ],
    ),
    "requested_reports": Case(
        "request_id bigint, job string, success bigint, failure bigint, aborted bigint, failure_pct double",
        {
            **history(
                record(1),
                record(2, BAD, seconds=601),
                record(3, STOPPED, time_at_offset(days=-1)),
            ),
            "report_requests": [
                {
                    "request_id": request_id,
                    "job": job,
                    "requested_at": time_at_offset(seconds),
                    "range_hours": hours,
                }
                for request_id, (job, seconds, hours) in enumerate(
                    [
                        ("job", 600, None),
                        ("job", 3599, 1),
                        ("job", 3600, 1),
                        ("JOB", 700, None),
                        ("", 700, None),
                    ]
                )
            ],
        },
        [
            (0, "job", 1, 0, 1, 0.0),
            (1, "job", 1, 1, 0, 50.0),
            (2, "job", 0, 0, 0, 0.0),
            (3, "JOB", 0, 0, 0, 0.0),
        ],
    ),
    "unknown_results": Case(
        "job string, number bigint, line_id bigint, result string, start_time timestamp_ntz, agent string",
        history(
            record(1, ODD),
            record(1),
            record(2, line_id=7),
            record(2, "success", line_id=8, agent=None),
        ),
        [("job", 2, 8, "success", time_at_offset(), None)],
    ),
    "agent_roster": Case(
        "job string, agent string, builds bigint, first_start timestamp_ntz, last_start timestamp_ntz, recent boolean",
        history(
            record(1, ODD, "2025-01-01"),
            record(2, start="2025-10-17"),
            record(3, start="2025-10-16 23:59:59", agent=""),
            record(4, agent=None),
        ),
        [
            ("job", "", 1, *[to_datetime("2025-10-16 23:59:59")] * 2, False),
            ("job", "a", 2, to_datetime("2025-01-01"), to_datetime("2025-10-17"), True),
        ],
    ),
    "parameter_profile": Case(
        """job string, action_index int, name string, entries bigint, builds bigint, empty_values bigint,
        distinct_values bigint""",
        {
            "build_details": [
                fetch(1),
                fetch(
                    1,
                    None,
                    actions=[None, parameters(("X", "1"), ("X", ""), (None, "2"))],
                ),
                fetch(
                    2, actions=[parameters(x="1"), parameters(("X", None), ("X", "1"))]
                ),
            ]
        },
        [("job", 0, "x", 1, 1, 0, 1), ("job", 1, "X", 4, 2, 2, 2)],
    ),
    "build_number_gaps": Case(
        "job string, first_missing bigint, last_missing bigint, missing bigint, listed bigint",
        {
            **history(*map(record, [2, 3, 3, 7, 10**12])),
            "job_listings": [
                listing([1, 4, 7], [4, 6]),
                listing([5, 8], http_status=500),
            ],
        },
        [("job", 4, 6, 3, 2), ("job", 8, 10**12 - 1, 10**12 - 8, 0)],
    ),
    "history_freshness": Case(
        "job string, last_stored bigint, last_listed bigint, backlog bigint, state string",
        {
            **history(*(record(5, job=job) for job in "bcou")),
            "job_listings": [
                *(
                    listing(numbers, job=job)
                    for job, numbers in zip(
                        "bccon", [[6, 7, 7], [9], [4, 5], [7], [1, 2]]
                    )
                ),
                *(listing([], [9], job=job) for job in "cu"),
            ],
        },
        [
            ("b", 5, 7, 2, "behind"),
            ("c", 5, 5, 0, "current"),
            ("n", None, 2, 2, "new"),
            ("o", 5, 7, 1, "overrun"),
            ("u", 5, None, None, "unlisted"),
        ],
    ),
    "ingest_lag": Case(
        "job string, day date, builds bigint, late bigint, p50_ms double, p90_ms double, max_ms bigint",
        {
            "build_details": [
                *(
                    fetch(n, fetched_at=time_at_offset(600 + lag))
                    for n, lag in [(1, -10), (2, 300), (3, 310), (3, 999)]
                ),
                fetch(
                    1,
                    job="micro",
                    fetched_at=to_datetime("1970-01-01 00:10"),
                    timestamp_ms=10**15,
                ),
            ]
        },
        [
            ("job", WEDNESDAY, 3, 1, 300e3, 308e3, 310_000),
            ("micro", date(1970, 1, 1), 1, 0, -1e15, -1e15, -(10**15)),
        ],
    ),
    "overdue_builds": Case(
        "job string, number bigint, agent string, running_sec bigint, p90_sec double",
        {
            **history(
                record(1, seconds=100),
                record(2, seconds=200),
                record(3, BAD, seconds=9000),
            ),
            "build_details": [
                *(
                    fetch(n, None, fetched_at=time_at_offset(seconds))
                    for n, seconds in [(3, 999), (4, 190.9), (5, 10), (5, 191)]
                ),
                fetch(6),
                fetch(6, None),
            ],
        },
        [("job", 5, "a", 191, 190.0)],
    ),
    "record_drift": Case(
        "job string, number bigint, field string, stored_value string, fetched_value string",
        {
            **history(record(1, agent=None), record(2, agent=None), record(3)),
            "build_details": [
                fetch(1, BAD),
                fetch(1, duration_ms=600_999, built_on=None),
                fetch(2, BAD, duration_ms=599_999, built_on=""),
                fetch(2, None),
            ],
        },
        [
            ("job", 2, "agent", None, ""),
            ("job", 2, "duration_sec", "600", "599"),
            ("job", 2, "result", OK, BAD),
        ],
    ),
    "fleet_agent_daily": Case(
        """agent string, day date, jobs bigint, success bigint, failure bigint, aborted bigint, failure_pct double,
        p90_sec double""",
        history(
            *(record(n, seconds=100 * n) for n in (1, 2, 3)),
            record(1, BAD, job="x"),
            record(1, ODD, job="y"),
            record(4, STOPPED, agent=""),
            record(5, agent=None),
        ),
        [
            ("", WEDNESDAY, 1, 0, 0, 1, None, None),
            ("a", WEDNESDAY, 2, 3, 1, 0, 25.0, 280.0),
        ],
    ),
    "agent_failure_excess": Case(
        "agent string, builds bigint, failures bigint, expected double, ratio double",
        history(
            record(1, BAD),
            record(2),
            record(3, agent="b"),
            record(4, BAD, agent=None),
            record(1, BAD, job="alone"),
        ),
        [("a", 2, 1, 0.0, None), ("b", 1, 0, 0.5, 0.0)],
    ),
    "agent_pools": Case(
        "agent string, pool string, agents bigint, jobs bigint",
        history(
            *(
                record(n, ODD, job=j, agent=a)
                for n, (j, a) in enumerate(zip("xxyyzzx", [*"cbbZd", None, None]))
            )
        ),
        [("Z", "Z", 3, 2), ("b", "Z", 3, 2), ("c", "Z", 3, 2), ("d", "d", 1, 1)],
    ),
    "agent_speed_factors": Case(
        "agent string, builds bigint, factor double",
        history(
            record(1, seconds=100),
            record(2, seconds=400, agent="b"),
            record(3, seconds=0),
            record(4, BAD),
        ),
        [("a", 1, 0.5), ("b", 1, 2.0)],
    ),
    "agent_busy_time": Case(
        "agent string, day date, builds bigint, build_sec bigint, busy_sec bigint",
        history(
            record(1),
            record(2, ODD, time_at_offset(300)),
            record(3, seconds=0),
            record(4, OK, "2025-10-29 23:59", 86_460),
        ),
        [("a", WEDNESDAY, 3, 1260, 960), ("a", day(1), 1, 86_400, 86_400)],
    ),
    "peak_concurrency": Case(
        "bucket timestamp_ntz, peak bigint, peak_at timestamp_ntz",
        history(
            record(1, seconds=7200),
            record(2, ODD, time_at_offset(60), agent=None),
            record(3, OK, time_at_offset(660)),
            record(4, OK, time_at_offset(70), 0),
        ),
        [
            (time_at_offset(), 2, time_at_offset(60)),
            (time_at_offset(3600), 1, time_at_offset(3600)),
        ],
    ),
    "agent_contention": Case(
        "agent string, others bigint, builds bigint, failures bigint, success_sec_avg double",
        history(
            record(1),
            record(1, seconds=300, job="x"),
            record(2, BAD, time_at_offset(600)),
            record(3, ODD, time_at_offset(1), 0),
        ),
        [("a", 0, 1, 1, None), ("a", 1, 2, 0, 450.0), ("a", 2, 1, 0, None)],
    ),
    "weekly_load_profile": Case(
        "queue string, weekday int, hour int, builds bigint, failures bigint, machine_sec bigint, share_pct double",
        history(
            record(1),
            record(2, BAD, time_at_offset(3599, -7)),
            record(3, ODD),
            record(4, start="2025-10-26 23:59"),
        ),
        [
            (
                "check",
                *bucket,
                *{(3, 10): (3, 1, 1800, 75.0), (7, 23): (1, 0, 600, 25.0)}.get(
                    bucket, (0, 0, 0, 0.0)
                ),
            )
            for bucket in (
                (weekday, hour) for weekday in range(1, 8) for hour in range(24)
            )
        ],
    ),
    "project_rollup": Case(
        """level int, project string, branch string, queue string, success bigint, failure bigint, aborted bigint,
        failure_pct double, jobs bigint, machine_sec bigint, wasted_sec bigint""",
        history(
            record(1, project="p", branch="b"),
            record(1, BAD, seconds=30, job="x", project="p", branch="b"),
            record(2, STOPPED, seconds=5),
            record(3, ODD, project="q"),
        ),
        [
            (0, None, None, None, 1, 1, 1, 50.0, 2, 635, 35),
            *(
                (*keys, 1, 1, 0, 50.0, 2, 630, 30)
                for keys in [(1, "p", None, None), (2, "p", "b", None)]
            ),
            (3, "p", "b", "check", 1, 1, 0, 50.0, 2, 630, 30),
            *(
                (level, None, None, queue, 0, 0, 1, 0.0, 1, 5, 5)
                for level, queue in [(1, None), (2, None), (3, "check")]
            ),
        ],
    ),
    "top_failing_jobs": Case(
        "day date, place int, job string, failure bigint, total bigint, share_pct double",
        history(
            *(record(1, BAD, job=job) for job in "abcdefghijZ"),
            record(2, BAD, job="j"),
            record(2, job="a"),
        ),
        [
            (WEDNESDAY, 1, "j", 2, 2, 200 / 12),
            *(
                (WEDNESDAY, n, job, 1, 1, 100 / 12)
                for n, job in enumerate("Zbcdefghi", 2)
            ),
        ],
    ),
    "rolling_job_stats": Case(
        "job string, day date, success bigint, failure bigint, failure_pct double, p90_sec double",
        history(
            record(1, OK, time_at_offset(), 100),
            record(2, OK, time_at_offset(0, 1), 200),
            record(3, BAD, time_at_offset(0, 9)),
            record(4, STOPPED, time_at_offset(0, 11)),
        ),
        [
            ("job", day(0), 1, 0, 0.0, 100.0),
            *(("job", day(days), 2, 0, 0.0, 190.0) for days in range(1, 7)),
            ("job", day(7), 1, 0, 0.0, 200.0),
            ("job", day(8), 0, 0, None, None),
            ("job", day(9), 0, 1, 100.0, None),
        ],
    ),
    "period_comparison": Case(
        """job string, total_before bigint, total_after bigint, failure_pct_before double, failure_pct_after double,
        p50_sec_before double, p50_sec_after double, slowdown double""",
        history(
            *(
                record(n, OK, f"2025-10-{n:02}", seconds)
                for n, seconds in [(1, 9), (2, 100), (15, 200), (16, 450), (30, 9)]
            ),
            record(29, BAD, "2025-10-29 23:59:59"),
            record(1, job="new"),
        ),
        [
            ("job", 2, 2, 0.0, 50.0, 150.0, 450.0, 3.0),
            ("new", 0, 1, None, 0.0, None, 600.0, None),
        ],
    ),
    "failure_streaks": Case(
        """job string, first_number bigint, last_number bigint, failures bigint, broken_at timestamp_ntz,
        fixed_at timestamp_ntz, repair_sec bigint""",
        history(
            record(9, BAD),
            record(1, STOPPED, time_at_offset(1)),
            record(2, BAD, time_at_offset(2)),
            record(3, OK, time_at_offset(2)),
            record(4, BAD, time_at_offset(2)),
        ),
        [
            ("job", 4, 4, 1, time_at_offset(2), None, None),
            ("job", 9, 2, 2, time_at_offset(), time_at_offset(602), 602),
        ],
    ),
    "flaky_jobs": Case(
        """job string, series bigint, retried bigint, recovered bigint, flips bigint, retry_sec bigint,
        recovered_pct double""",
        history(
            *(
                record(n, result, seconds=n, change_id="1")
                for n, result in enumerate([BAD, STOPPED, OK, BAD], 1)
            ),
            record(6, change_id="2"),
            record(5, BAD, time_at_offset(1), 10, change_id="2"),
            *(
                record(7 + n, change_id=change_id, queue="gate")
                for n, change_id in enumerate(["1", "2", ""])
            ),
        ),
        [("job", 4, 2, 1, 3, 17, 25.0)],
    ),
    "failure_incidents": Case(
        """incident_id bigint, failures bigint, jobs bigint, agents bigint, started_at timestamp_ntz,
        ended_at timestamp_ntz""",
        history(
            record(1, BAD, line_id=3, agent=None),
            record(2, BAD, time_at_offset(1800), line_id=2),
            record(1, BAD, time_at_offset(3600), job="x", line_id=4, change_id="7"),
            record(
                1,
                BAD,
                time_at_offset(3600),
                job="y",
                line_id=5,
                change_id="7",
                agent="",
            ),
            *(
                record(
                    2,
                    BAD,
                    time_at_offset(5401),
                    job=job,
                    line_id=n,
                    change_id="",
                    agent=None,
                )
                for n, job in [(6, "y"), (7, "z")]
            ),
        ),
        [
            (2, 4, 3, 2, time_at_offset(), time_at_offset(4200)),
            (6, 1, 1, 0, time_at_offset(5401), time_at_offset(6001)),
            (7, 1, 1, 0, time_at_offset(5401), time_at_offset(6001)),
        ],
    ),
    "duration_outliers": Case(
        """job string, number bigint, result string, agent string, duration_sec bigint, median_sec double,
        mad_sec double""",
        history(
            *(
                record(n, seconds=100 + n, job=job)
                for job, count in [("job", 10), ("few", 9)]
                for n in range(count)
            ),
            *(
                record(n, ODD, seconds=n, job=job)
                for n in (119, 120)
                for job in ("job", "few")
            ),
        ),
        [("job", 120, ODD, "a", 120, 104.5, 2.5)],
    ),
    "change_lead_time": Case(
        """change_id string, builds bigint, jobs bigint, failures bigint, machine_sec bigint, first_start timestamp_ntz,
        passed_at timestamp_ntz, lead_sec bigint""",
        history(
            record(1, BAD, time_at_offset(-100), change_id="1"),
            *(gate_record(1, "1", 90, BAD), gate_record(2, "1", 50)),
            *(
                gate_record(3, "2", 10),
                gate_record(4, "2", 10, STOPPED),
                gate_record(5, "", 1),
            ),
        ),
        [
            ("1", 3, 2, 2, 740, time_at_offset(-100), time_at_offset(50), 150),
            ("2", 2, 1, 0, 20, time_at_offset(), None, None),
        ],
    ),
    "change_rounds": Case(
        """change_id string, queue string, round_no int, builds bigint, started_at timestamp_ntz,
        ended_at timestamp_ntz,
        passed boolean, last_job string""",
        history(
            record(1, seconds=1200, job="b", change_id="1"),
            record(1, start=time_at_offset(600), job="Z", change_id="1"),
            record(1, ODD, time_at_offset(1201), change_id="1"),
        ),
        [
            ("1", "check", 1, 2, time_at_offset(), time_at_offset(1200), True, "Z"),
            (
                "1",
                "check",
                2,
                1,
                time_at_offset(1201),
                time_at_offset(1801),
                False,
                "job",
            ),
        ],
    ),
    "breakage_suspects": Case(
        """job string, number bigint, project string, branch string, broken_at timestamp_ntz, good_number bigint,
        good_at timestamp_ntz, suspects bigint, first_suspect string, last_suspect string""",
        history(
            *(
                post_merge_record(1, OK, 10),
                post_merge_record(2, STOPPED, 15),
                post_merge_record(3, BAD, 20, "periodic"),
                post_merge_record(4, BAD, 30),
            ),
            *(post_merge_record(5, OK, 40), post_merge_record(6, BAD, 40)),
            *(
                gate_record(n, change_id, end)
                for n, (change_id, end) in enumerate(zip("xcbay", [10, 11, 20, 20, 21]))
            ),
            *(
                gate_record(8, "failed", 15, BAD),
                gate_record(9, "elsewhere", 15, branch="stable"),
            ),
        ),
        [
            (
                "job",
                3,
                "p",
                "main",
                time_at_offset(20),
                1,
                time_at_offset(10),
                3,
                "c",
                "b",
            ),
            (
                "job",
                6,
                "p",
                "main",
                time_at_offset(40),
                5,
                time_at_offset(40),
                0,
                None,
                None,
            ),
        ],
    ),
    "check_job_selection": Case(
        "project string, job string, machine_sec bigint, caught bigint, pick int, newly_caught bigint",
        history(
            *(check_record("unit", change_id, 30) for change_id in "123"),
            *(check_record("lint", change_id, 10) for change_id in "12"),
            check_record("Style", "1", 10),
            check_record("docs", "1", 1, OK),
            check_record("slow", "3", 91),
        ),
        [
            ("p", "Style", 10, 1, 1, 1),
            ("p", "lint", 20, 2, 2, 1),
            ("p", "unit", 90, 3, 3, 1),
            ("p", "slow", 91, 1, None, 0),
            ("p", "docs", 1, 0, None, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases in a thread pool, since a single small query leaves most cores idle."""

    def run_case(name, data_dir):
        result_df = QUERIES[name].run(
            spark, write_tables(data_dir, **CASES[name].tables)
        )
        return result_df.dtypes, rows(result_df)

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_schema_and_rows(results, name):
    dtypes, actual = results.pop(name).result()
    assert dtypes == [
        tuple(column.split()) for column in CASES[name].columns.split(",")
    ]
    assert_same_rows(actual, CASES[name].expected)
