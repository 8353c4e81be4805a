"""Tests for the cost of processing a large backlog in streams that keep every build in state."""

import pyarrow.parquet as pq
from pyspark.sql.functions import count

from buildtally.plans.streams import stream_broken_jobs
from buildtally.streaming import changes, landing
from buildtally.streaming.restating import LiveBrokenJobs
from tests.support import to_datetime, land, record, rows, write_tables


def test_batch_count_does_not_grow_with_backlog_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "ROWS_PER_FILE", 2)
    monkeypatch.setattr(landing, "FILES_PER_CORE", 1)
    num_builds = 2 * (6 * spark.sparkContext.defaultParallelism + 1)
    data_dir = write_tables(
        tmp_path / "in", build_history=[record(n, "FAILURE") for n in range(num_builds)]
    )
    assert rows(stream_broken_jobs(spark, data_dir, f"{tmp_path}/out"), "failures") == [
        (num_builds,)
    ]
    assert len(list(tmp_path.glob("out/_stream/commits/[0-9]*"))) == landing.MIN_BATCHES


def test_backfill_lands_all_records_with_only_required_columns(spark, tmp_path):
    builds = [record(1), record(2, "UNSTABLE"), record(1, "FAILURE")]
    job = LiveBrokenJobs(spark, f"{tmp_path}/out")
    broken_jobs_df = landing.backfill(
        job,
        write_tables(tmp_path / "in", build_history=builds),
        "build_history",
        min_batches=1,
    )
    assert rows(broken_jobs_df, "job", "failures") == [("job", 1)]
    required_columns = ("line_id", "job", "number", "result", "start_time")
    landed_table = pq.read_table(tmp_path / "out/landing/build_history").sort_by(
        "line_id"
    )
    assert landed_table.to_pylist() == [
        {name: build[name] for name in required_columns} for build in builds
    ]


def test_records_are_shuffled_as_one_row_per_chunk_and_state_entry(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "ROWS_PER_DEAL", 40)
    dataframe_cls = type(spark.range(0))
    original_group_by = dataframe_cls.groupBy

    def group_by_with_row_count(df, *keys):
        is_keyed_by_entry = [key for key in keys if isinstance(key, str)] == ["entry"]
        return original_group_by(
            df.observe("shuffled", count("*")) if is_keyed_by_entry else df, *keys
        )

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_with_row_count)
    builds = [
        record(n, "SUCCESS" if n in (70, 90) else "FAILURE", "1960-01-01")
        for n in range(100)
    ]
    land(
        f"{tmp_path}/in",
        "build_history",
        [record(90, "FAILURE", "1960-01-01"), *builds],
    )
    job = LiveBrokenJobs(spark, f"{tmp_path}/out")
    job.settings = {
        **job.settings,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    }
    query = job.start(
        landing.read_landing_stream(spark, f"{tmp_path}/in", "build_history"),
        every=None,
    )
    query.awaitTermination()
    assert rows(job.read()) == [("job", 29, to_datetime("1960-01-01"), 70)]
    assert tuple(query.recentProgress[0].observedMetrics["shuffled"]) == (3,)
