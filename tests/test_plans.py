"""Tests for physical plans with automatic broadcast joins disabled to simulate cluster-scale data."""

import re
from datetime import timedelta

import pytest

from buildtally.jobs.publish import build_report_histogram
from buildtally.operators import recent
from buildtally.operators.frames import summarize
from buildtally.operators.joins import SALTS, salted_join
from buildtally.operators.recent import get_builds_since, range_view
from buildtally.operators.timeseries import ReportRange
from buildtally.plans.catalog import QUERIES
from buildtally.sources.tables import read_history
from tests.support import (
    assert_same_rows,
    to_datetime,
    read_data_files,
    connect_duckdb,
    make_input_df,
    record,
    rows,
    settings,
    corrupt_files,
    write_tables,
)


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield


@pytest.fixture
def final_plan(capsys):
    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def all_plans(spark, final_plan, monkeypatch):
    """Return a function that captures the plans of a query's result and every DataFrame it checkpoints."""
    checkpoint_plans = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df):
        checkpoint_plans.append(final_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return lambda run_query: final_plan(run_query()) + "".join(checkpoint_plans)


@pytest.mark.parametrize(
    "name",
    [
        "agent_contention",
        "build_number_gaps",
        "carry_project",
        "duration_outliers",
        "failure_cause_attribution",
        "failure_streaks",
        "fleet_agent_daily",
        "history_files_check",
        "ingest_lag",
        "job_cofailures",
        "peak_concurrency",
        "requested_reports",
        "rolling_job_stats",
        "top_failing_jobs",
    ],
)
def test_large_table_is_scanned_and_parsed_once_and_stays_distributed(
    spark, odd_dir, all_plans, name
):
    plan = all_plans(lambda: QUERIES[name].run(spark, odd_dir))
    scanned_tables = re.findall(
        r"(build_history|build_details|job_listings|history_lines)\.parquet", plan
    )
    assert 0 < len(scanned_tables) == len(set(scanned_tables))
    assert plan.count("from_json(") <= 1
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Broadcast|Python", plan)


@pytest.mark.parametrize("name", ["agent_stats_hourly", "job_stats_configured"])
def test_range_report_stays_distributed_and_broadcasts_only_bitmaps(
    spark, odd_dir, all_plans, name
):
    """Range reports use extra scans to avoid shuffling old builds."""
    plan = all_plans(lambda: QUERIES[name].run(spark, odd_dir))
    assert 0 < plan.count("build_history.parquet") <= 5
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)
    assert all("_word" in join for join in re.findall("BroadcastHashJoin.*", plan))


def test_overall_stats_reads_six_columns_and_deduplicates_before_shuffle(
    spark, odd_dir, all_plans
):
    plan = all_plans(lambda: QUERIES["overall_stats"].run(spark, odd_dir))
    columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )
    assert columns == {
        "line_id",
        "job",
        "number",
        "result",
        "start_time",
        "duration_sec",
    }
    assert re.search(r"WindowGroupLimit .* Partial", plan) and not re.search(
        "SortMergeJoin|ShuffledHashJoin", plan
    )


@pytest.fixture
def ranked(monkeypatch):
    """Record the input row count of each latest-record deduplication, which requires a shuffle."""
    input_counts = []
    deduplicate = recent.latest_records
    monkeypatch.setattr(
        recent,
        "latest_records",
        lambda df: input_counts.append(df.count()) or deduplicate(df),
    )
    return input_counts


def test_early_future_dated_record_adds_only_one_row_to_shuffle(spark, ranked):
    records = [
        record(0, start="2099-01-01"),
        *(record(number, start="2025-01-05") for number in range(1, 900)),
    ]
    history_df = make_input_df(spark, "build_history", [*records, record(900)])
    assert rows(
        range_view(history_df, to_datetime("2025-10-29"), ["job"]).builds, "number"
    ) == [(0,), (1,), (899,), (900,)]
    assert rows(get_builds_since(history_df, to_datetime("2025-10-29")), "number") == [
        (0,),
        (900,),
    ]
    assert ranked == [4, 2]


def test_saturated_key_filter_does_not_change_results(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(recent, "SIEVE_WORDS", 2)
    query = QUERIES["agent_stats_hourly"]
    assert_same_rows(
        rows(query.run(spark, odd_dir)),
        connect_duckdb(odd_dir).execute(query.sql).fetchall(),
    )


def test_short_range_report_deduplicates_small_fraction_of_history(
    spark, sample_dir, ranked
):
    QUERIES["job_stats_hourly"].run(spark, sample_dir)
    assert 0 < sum(ranked) < read_history(spark, sample_dir).count() / 10


@pytest.mark.parametrize(
    "numbers, replaced, in_range, began_earlier, searched",
    [
        ([1, 2, 3], [1], [9], True, False),
        ([1, 2], [1, 2], [9], False, False),
        ([1, 2, 3], [1, 3], [9], True, True),
        ([1, 2, 3], [1, 2, 3], [9], False, True),
        ([1, 2, 3], [1, 3], [], False, False),
    ],
)
def test_old_builds_are_searched_only_if_boundary_records_cannot_resolve_reported_series(
    spark, ranked, numbers, replaced, in_range, began_earlier, searched
):
    records = [record(number, start="2025-01-05") for number in numbers] + [
        record(number) for number in in_range
    ]
    records += [
        record(number, result="UNSTABLE", start="2025-01-05") for number in replaced
    ]
    builds_df = range_view(
        make_input_df(spark, "build_history", records),
        to_datetime("2025-10-29"),
        ["job"],
    ).builds
    expected_starts = [to_datetime("2025-01-05")] * began_earlier + [
        to_datetime("2025-10-29 10:00")
    ] * len(in_range)
    assert [start for (start,) in rows(builds_df, "start_time")] == expected_starts
    assert len(ranked) == 1 + searched


@pytest.mark.parametrize("idle_series", [False, True])
def test_range_report_scans_history_twice(spark, tmp_path, all_plans, idle_series):
    history_df = read_history(
        spark,
        write_tables(
            tmp_path, build_history=[record(1, start="2025-01-05"), record(2)]
        ),
    )
    plan = all_plans(
        lambda: range_view(
            history_df,
            to_datetime("2025-10-29"),
            ["job", "agent"],
            idle_series=idle_series,
        ).builds
    )
    assert plan.count("build_history.parquet") == 2


def test_publish_scans_history_twice_without_count_actions(
    spark, tmp_path, all_plans, monkeypatch
):
    input_dir = write_tables(
        tmp_path, build_history=[record(1, start="2025-01-05", job="idle"), record(2)]
    )
    monkeypatch.setattr(type(spark.range(0)), "count", None)
    plan = all_plans(
        lambda: QUERIES["report_publish"].run(spark, input_dir, str(tmp_path))
    )
    assert plan.count("build_history.parquet") == 2
    assert rows(spark.read.parquet(f"{tmp_path}/reports/header"), "job") == [
        ("idle",),
        ("job",),
    ]


def test_archive_reports_prune_day_partitions_outside_range(
    spark, tmp_path, final_plan
):
    records = [
        record(days_ago, start=to_datetime("2025-10-30 09:00") - timedelta(days_ago))
        for days_ago in (0, 3, 14, 15, 40)
    ]
    records += [
        record(1, start="2025-09-01", job="new", agent="b"),
        record(1, job="new"),
        record(3, "FAILURE"),
    ]
    input_dir = write_tables(tmp_path / "in", build_history=records)
    archive_dir = tmp_path / "archive"
    plan = final_plan(QUERIES["report_range"].run(spark, input_dir, str(archive_dir)))
    assert re.search(r"PartitionFilters: \[[^\]]*day#\d+ >= 2025-10-16", plan)

    corrupt_files(
        path
        for path in archive_dir.glob("records/*/day=*/*.parquet")
        if path.parent.name < "day=2025-10-16"
    )
    files_before = read_data_files(archive_dir)
    results = {
        "report_range": QUERIES["report_range"].run(spark, input_dir, str(archive_dir))
    }
    results |= {
        name: QUERIES[name].run(spark, str(archive_dir))
        for name in ("latest_summary", "report_publish")
    }
    for name, result_df in results.items():
        assert_same_rows(
            rows(result_df),
            connect_duckdb(input_dir).execute(QUERIES[name].sql).fetchall(),
        )
    assert read_data_files(archive_dir) == files_before


def test_job_subset_report_pre_aggregates_old_builds_before_join(
    spark, odd_dir, all_plans
):
    builds_df = read_history(spark, odd_dir)
    jobs_df = spark.range(3).selectExpr("IF(id = 0, 'hot', string(id)) AS job")
    plan = all_plans(
        lambda: build_report_histogram(
            builds_df, ReportRange(to_datetime("2025-10-30")), jobs_df
        ).cells
    )
    first_stage = plan.partition("build_history.parquet")[0].rpartition("Exchange")[2]
    assert "partial_sum" in first_stage


def test_single_job_report_pushes_job_filter_down_to_every_scan(
    spark, odd_dir, all_plans
):
    plan = all_plans(
        lambda: QUERIES["agent_stats_hourly"].run(spark, odd_dir, job="hot")
    )
    assert 0 < plan.count("PushedFilters") == plan.count("EqualTo(job,hot)")


def test_range_filter_is_pushed_down_without_returning_superseded_records(
    spark, tmp_path, final_plan
):
    old_date, new_date = "2025-01-05", "2025-10-29"
    records = [
        record(1, start=old_date),
        record(2, start=old_date),
        record(3, start=new_date),
        record(4, start=new_date),
    ]
    records += [record(2, start=new_date), record(3, start=old_date)]
    builds_df = get_builds_since(
        read_history(spark, write_tables(tmp_path, build_history=records)),
        to_datetime(new_date),
    )
    assert rows(builds_df, "number") == [(2,), (4,)]
    assert f"GreaterThanOrEqual(line_id,{records[2]['line_id']})" in final_plan(
        builds_df
    )


@pytest.fixture
def joined_to_own_totals(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 999) AS key"
    )
    return lambda salt_col: salted_join(
        skewed_df, summarize(skewed_df, ["key"], rows="count(*)"), ["key"], salt_col
    )


def test_salting_distributes_hot_key_across_partitions(spark, joined_to_own_totals):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "97"},
    ):
        hot_key_df = (
            joined_to_own_totals("id")
            .selectExpr("key", "spark_partition_id() AS task")
            .filter("key = 0")
        )
        partition_sizes = [
            size for _, size in rows(summarize(hot_key_df, ["task"], rows="count(*)"))
        ]
    assert (
        sum(partition_sizes) == 20_000 and max(partition_sizes) < 2.2 * 20_000 / SALTS
    )


def test_aqe_splits_partitions_still_skewed_after_salting(
    spark, joined_to_own_totals, final_plan
):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, skew_conf):
        plan = final_plan(
            summarize(joined_to_own_totals("key"), ["key"], total="sum(id * rows)")
        )
    assert "skew=true" in plan
