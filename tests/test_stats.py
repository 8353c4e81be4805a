"""Tests for report statistics against hand-computed expected values."""

from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from buildtally.errors import UnknownResultError
from buildtally.jobs.publish import publish_history
from buildtally.operators.history import latest_records
from buildtally.operators.percentiles import compute_duration_percentiles
from buildtally.operators.recent import range_view
from buildtally.operators.reports import latest_summary, build_report_headers
from buildtally.operators.stats import agent_stats, overall_stats
from buildtally.operators.timeseries import ReportRange, sort_chronologically
from buildtally.sinks.report_store import ReportStore
from tests.support import (
    assert_same_rows,
    to_datetime,
    make_input_df,
    make_history_df,
    record,
    rows,
    settings,
)

AS_OF = to_datetime("2017-12-14 10:55:06")
FIVE_DAYS = ReportRange(AS_OF, 120)
ZERO_METRICS = (0,) * 12


def day(number):
    return datetime(2017, 12, number)


@pytest.fixture(scope="module")
def builds(spark):
    return make_history_df(
        spark,
        [
            record(9, "FAILURE", "2017-12-14 09:20:00", 100),
            record(1, "SUCCESS", "2017-12-01 12:00:00", 500, agent="c"),
            record(2, "SUCCESS", "2017-12-09 15:00:00", 600),
            record(3, "SUCCESS", "2017-12-11 08:00:00", 600),
            record(4, "SUCCESS", "2017-12-11 09:00:00", 1200),
            record(5, "FAILURE", "2017-12-11 10:00:00", 300, agent="b"),
            record(6, "ABORTED", "2017-12-11 23:59:59", 30, agent="b"),
            record(7, "ABORTED", "2017-12-13 00:00:00", 45, agent="b"),
            record(8, "SUCCESS", "2017-12-14 07:10:00", 615),
        ],
    )


def test_daily_report_drops_the_cutoff_day_and_fills_empty_days(builds):
    report = sort_chronologically(overall_stats(builds, FIVE_DAYS), ["job"]).drop("job")
    assert [tuple(row) for row in report.collect()] == [
        (day(10), *ZERO_METRICS),
        (day(11), 2, 1, 1, 3, 66.7, 33.3, 30, 1200, 532.5, 15.0, 19.0, 15.0),
        (day(12), *ZERO_METRICS),
        (day(13), 0, 0, 1, 0, 0.0, 0.0, 45, 45, 45.0, 0.0, 0.0, 0.0),
        (day(14), 1, 1, 0, 2, 50.0, 50.0, 100, 615, 357.5, 10.2, 10.2, 10.2),
    ]


def test_chronological_order_holds_across_jobs_and_partitions(spark):
    builds = make_history_df(
        spark,
        [record(n, start=day(n), job=job) for job in "fedcba" for n in (14, 10, 12)],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report = overall_stats(builds, FIVE_DAYS).select("job", "bucket")
        unordered = report.collect()
        ordered = sort_chronologically(report, ["job"]).collect()
    assert (
        unordered
        != ordered
        == [(job, day(n)) for job in "abcdef" for n in range(10, 15)]
    )


@pytest.mark.parametrize(
    ("report", "series"), [(overall_stats, ["job"]), (agent_stats, ["job", "agent"])]
)
def test_range_view_report_matches_full_history_report(spark, report, series):
    old, recent = day(1), day(12)
    jobs = [
        "left the range",
        "entered it",
        "became unknown",
        "changed agent",
        "has another",
    ]
    records = [record(1, start=old, job=job) for job in jobs[1:]] + [
        record(2, start=old, job="has another")
    ]
    records += [
        record(1, "UNSTABLE", old, job=job) for job in ("became unknown", "has another")
    ]
    records += [record(1, start=old, job="changed agent", agent="b")]
    records += [record(1, start=recent, job=job) for job in jobs[:2]] + [
        record(1, start=old, job=jobs[0])
    ]
    records += [record(9, start=day(13), job=job) for job in jobs]
    history = make_history_df(spark, records)

    actual = rows(
        report(range_view(history, FIVE_DAYS.start, series).builds, FIVE_DAYS)
    )
    assert actual == rows(report(latest_records(history), FIVE_DAYS))
    jobs_with_prior_builds = {
        "left the range",
        "has another",
        *(["changed agent"] if series == ["job"] else []),
    }
    assert {row[0] for row in actual if day(10) in row} == jobs_with_prior_builds


def test_published_job_series_start_accounts_for_old_builds_of_inactive_agents(
    spark, tmp_path
):
    records = [
        record(1, start=day(1), agent="retired"),
        record(2, start=day(12), agent="new"),
    ]
    store = ReportStore(spark, str(tmp_path))
    publish_history(store, make_history_df(spark, records), FIVE_DAYS)
    assert rows(store.table("job_stats"), "bucket", "success") == [
        (day(10), 0),
        (day(11), 0),
        (day(12), 1),
    ]
    assert rows(store.table("agent_stats"), "agent", "bucket") == [("new", day(12))]


def test_agent_stats_cover_only_each_agents_date_range(builds):
    assert rows(agent_stats(builds, FIVE_DAYS).drop("job")) == [
        ("a", day(10), *ZERO_METRICS),
        ("a", day(11), 2, 0, 0, 2, 100.0, 0.0, 600, 1200, 900.0, 15.0, 19.0, 15.0),
        ("a", day(12), *ZERO_METRICS),
        ("a", day(13), *ZERO_METRICS),
        ("a", day(14), 1, 1, 0, 2, 50.0, 50.0, 100, 615, 357.5, 10.2, 10.2, 10.2),
        ("b", day(11), 0, 1, 1, 1, 0.0, 100.0, 30, 300, 165.0, 0.0, 0.0, 0.0),
        ("b", day(12), *ZERO_METRICS),
        ("b", day(13), 0, 0, 1, 0, 0.0, 0.0, 45, 45, 45.0, 0.0, 0.0, 0.0),
    ]


def test_short_range_uses_hourly_buckets_and_summarizes_latest_bucket(builds):
    report = overall_stats(builds, ReportRange(AS_OF, 6))
    assert rows(report, "bucket") == [
        (datetime(2017, 12, 14, hour),) for hour in range(5, 10)
    ]
    assert rows(latest_summary(report)) == [
        ("job", to_datetime("2017-12-14 09:00"), 0, 1, 0.0, 100.0)
    ]


def test_job_with_only_old_builds_has_no_rows(builds):
    assert overall_stats(builds, ReportRange(to_datetime("2018-06-01"))).isEmpty()


def test_builds_in_session_time_zone_dst_gap_are_preserved(spark):
    dst_gap_df = make_history_df(spark, [record(1, start="2025-03-09 02:30")])
    report = overall_stats(dst_gap_df, ReportRange(to_datetime("2025-03-09 12:00"), 24))
    assert rows(report, "bucket", "success") == [(to_datetime("2025-03-09 02:00"), 1)]


@pytest.mark.parametrize("report", [overall_stats, agent_stats])
def test_strict_mode_fails_on_an_unknown_result_of_any_age(spark, report):
    records = [record(1, "UNSTABLE", "2001-01-01", agent=None), record(2, start=AS_OF)]
    with pytest.raises(UnknownResultError, match="UNSTABLE"):
        report(latest_records(make_history_df(spark, records)), FIVE_DAYS, strict=True)

    corrected_df = latest_records(
        make_history_df(spark, [*records, record(1, "FAILURE", AS_OF)])
    )
    assert rows(report(corrected_df, FIVE_DAYS, strict=True), "success", "failure") == [
        (1, 1)
    ]


def test_titles_use_hours_up_to_one_day_then_whole_days(spark):
    jobs = make_input_df(
        spark,
        "job_settings",
        [{"job": "lint", "range_hours": hours} for hours in (24, 36, 336)],
    )
    assert rows(
        build_report_headers(jobs, ReportRange(AS_OF, None)),
        "range_hours",
        "width",
        "title",
        "range_start",
    ) == [
        (24, "hour", "lint for last 24 hours", "10:55:06 13-Dec-2017"),
        (36, "day", "lint for last 1 days", "22:55:06 12-Dec-2017"),
        (336, "day", "lint for last 14 days", "10:55:06 30-Nov-2017"),
    ]


def test_rejects_timezone_aware_report_time(builds):
    with pytest.raises(ValueError, match="without a zone"):
        overall_stats(builds, ReportRange(AS_OF.replace(tzinfo=UTC)))


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-5, 200_000), min_size=1, max_size=25),
        min_size=10,
        max_size=30,
    )
)
def test_percentiles_match_numpy(spark, groups):
    builds = make_history_df(
        spark,
        (
            record(0, seconds=s, job=str(job))
            for job, group in enumerate(groups)
            for s in group
        ),
    )
    percentiles = {f"p{percent}": percent for percent in (0, 1, 50, 90, 100)}
    expected = [
        (str(job), *np.percentile(group, list(percentiles.values())))
        for job, group in enumerate(groups)
    ]
    assert_same_rows(
        rows(compute_duration_percentiles(builds, ["job"], **percentiles)), expected
    )
