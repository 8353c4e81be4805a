"""Test that approximate aggregates stay within their stated error bounds of the exact results."""

from math import ceil

import numpy as np
import pytest

from buildtally.plans import estimates
from buildtally.sinks.batches import read_committed_table
from tests.support import record, rows, read_stored_builds, write_tables


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def builds(data_dir):
    builds_pdf = read_stored_builds(data_dir)
    return builds_pdf.assign(
        week=builds_pdf.start_time.dt.to_period("W").dt.start_time.dt.date
    )


def test_full_history_percentiles_are_within_rank_error(spark, data_dir, builds):
    durations = dict(
        list(builds.query("result == 'SUCCESS'").groupby("job").duration_sec)
    )
    for job, success_count, *estimated in rows(
        estimates.approx_duration_percentiles(spark, data_dir)
    ):
        exact = durations.pop(job)
        assert (success_count, estimated) == (len(exact), sorted(estimated))
        for quantile, value in zip((0.5, 0.9, 0.99), estimated):
            assert (exact < value).mean() <= quantile + 0.005 and (
                exact <= value
            ).mean() >= quantile - 0.005
    assert durations == {}


def test_weekly_percentiles_are_within_one_percent(spark, data_dir, builds):
    successful_builds = builds.query("result == 'SUCCESS' and duration_sec >= 0")
    durations = dict(list(successful_builds.groupby(["job", "week"]).duration_sec))
    durations |= {
        (None, week): group
        for week, group in successful_builds.groupby("week").duration_sec
    }
    for job, week, count, *estimated in rows(
        estimates.approx_range_percentiles(spark, data_dir)
    ):
        exact = np.sort(durations.pop((job, week)))
        assert count == len(exact)
        assert estimated == pytest.approx(
            [exact[ceil(count * percentile / 100) - 1] for percentile in (50, 90)],
            rel=0.01,
        )
    assert durations == {}


def test_distinct_change_counts_are_within_tolerance_for_all_grouping_sets(
    spark, data_dir, builds
):
    change_builds = builds[builds.change_id.fillna("") != ""]
    groups = {
        (None, None): change_builds,
        **dict(list(change_builds.groupby(["queue", "week"]))),
    }
    groups |= {(queue, None): group for queue, group in change_builds.groupby("queue")}
    groups |= {(None, week): group for week, group in change_builds.groupby("week")}
    for queue, week, build_count, change_count in rows(
        estimates.approx_distinct_changes(spark, data_dir)
    ):
        group = groups.pop((queue, week))
        assert (build_count, change_count) == (
            len(group),
            pytest.approx(group.change_id.nunique(), rel=0.03, abs=2),
        )
    assert groups == {}


def test_daily_sketch_size_is_bounded(spark, tmp_path):
    same_day_records = (record(n, seconds=n, change_id=str(n)) for n in range(60_000))
    input_dir = write_tables(tmp_path / "in", build_history=same_day_records)
    estimates.approx_range_percentiles(spark, input_dir, f"{tmp_path}/durations")
    estimates.approx_distinct_changes(spark, input_dir, f"{tmp_path}/changes")
    (duration_row,) = read_committed_table(
        spark, f"{tmp_path}/durations", "duration_summaries"
    ).collect()
    (change_row,) = read_committed_table(
        spark, f"{tmp_path}/changes", "change_summaries"
    ).collect()
    assert len(duration_row.bins) < 600 and len(change_row.sketch) < 33_000
