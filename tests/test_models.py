"""Tests that models beat their baselines on held-out builds, avoid data leakage and detect injected patterns."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest

from buildtally.models.failure_causes import CAUSES, attribute_failures
from buildtally.models.load_forecast import forecast_load
from buildtally.models.track_record import (
    compute_history_features,
    join_history_features,
)
from buildtally.plans import predictions
from buildtally.plans.defaults import AS_OF, FORECAST_START, TRAINING_END
from buildtally.sinks.batches import read_committed_table
from buildtally.sources.tables import read_builds
from tests.support import (
    assert_same_rows,
    to_datetime,
    make_history_df,
    record,
    rows,
    read_stored_builds,
    write_tables,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_failure_risk_model_beats_training_failure_rate_baseline(
    spark, sample_dir, tmp_path
):
    builds = read_stored_builds(sample_dir).query("result in ('SUCCESS', 'FAILURE')")
    holdout = builds[builds.start_time >= TRAINING_END]
    scored = to_pandas(predictions.failure_risk_model(spark, sample_dir, str(tmp_path)))
    assert sorted(zip(scored.job, scored.number, scored.failed)) == sorted(
        zip(holdout.job, holdout.number, holdout.result == "FAILURE")
    )

    roc_auc = (
        scored.risk[scored.failed].to_numpy()[:, None]
        > scored.risk[~scored.failed].to_numpy()
    ).mean()
    brier_score = ((scored.risk - scored.failed) ** 2).mean()
    baseline_brier_score = (
        ((builds.drop(holdout.index).result == "FAILURE").mean() - scored.failed) ** 2
    ).mean()
    assert (
        scored.risk.between(0, 1).all()
        and roc_auc > 0.68
        and brier_score < 0.95 * baseline_brier_score
    )
    (metrics,) = rows(read_committed_table(spark, str(tmp_path), "quality"))
    assert metrics == pytest.approx(
        (len(scored), roc_auc, brier_score, baseline_brier_score), rel=1e-3
    )


def test_duration_model_beats_job_median_baseline(spark, sample_dir, tmp_path):
    builds = read_stored_builds(sample_dir).query(
        "result == 'SUCCESS' and duration_sec > 0"
    )
    training = builds[builds.start_time < TRAINING_END]
    predicted = to_pandas(predictions.duration_model(spark, sample_dir, str(tmp_path)))
    assert (
        len(predicted) == len(builds) - len(training)
        and (predicted.predicted_sec > 0).all()
    )

    medians = predicted.job.map(training.groupby("job").duration_sec.median()).fillna(
        training.duration_sec.median()
    )
    log_mae = np.log(predicted.predicted_sec / predicted.duration_sec).abs().mean()
    baseline_log_mae = np.log(medians / predicted.duration_sec).abs().mean()
    assert log_mae < 0.7 * baseline_log_mae
    assert_same_rows(
        rows(read_committed_table(spark, str(tmp_path), "quality")),
        [(len(predicted), log_mae, baseline_log_mae)],
    )


def test_history_features_include_only_builds_finished_before_start(spark):
    builds_df = make_history_df(
        spark,
        [
            record(1, start="2025-10-01 00:00", seconds=60),
            record(2, start="2025-10-02 09:00", seconds=3599),
            record(4, start="2025-10-02 09:00", seconds=3600),
            record(8, start="2025-10-02 10:00", seconds=-7200),
            record(16, start="2025-10-02 10:00", seconds=0),
        ],
    )
    features_df = join_history_features(
        builds_df,
        compute_history_features(builds_df, "job", "number", ever=None, lately=7200),
    )
    assert rows(features_df, "number", "ever_sum", "lately_sum") == [
        (1, 0, 0),
        (2, 1, 0),
        (4, 1, 0),
        (8, 3, 2),
        (16, 3, 2),
    ]


@pytest.mark.parametrize(
    "training",
    [[], [record(n, start="2025-10-01") for n in range(5)]],
    ids=["none", "one-sided"],
)
def test_models_handle_unseen_categories_with_empty_or_single_class_training_data(
    spark, tmp_path, training
):
    unseen = [
        record(1, job="new", agent=None, queue="other"),
        record(2, job="new", agent="fresh"),
    ]
    input_dir = write_tables(tmp_path, build_history=training + unseen)
    assert [
        0 <= risk <= 1
        for (risk,) in rows(predictions.failure_risk_model(spark, input_dir), "risk")
    ] == [True] * 2
    assert (
        rows(predictions.duration_model(spark, input_dir), "predicted_sec")
        == [(600,)] * 2
    )
    assert len(
        set(rows(predictions.job_clusters(spark, input_dir), "cluster"))
    ) == 1 + bool(training)


def test_load_forecast_beats_previous_week_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    result_df = predictions.load_forecast(spark, sample_dir, str(tmp_path))
    forecast = to_pandas(result_df)
    builds = read_stored_builds(sample_dir)
    hourly_counts = (
        builds.groupby(["queue", builds.start_time.dt.floor("h")]).size().to_dict()
    )
    hours = [FORECAST_START + timedelta(hours=hour) for hour in range(168)]
    assert rows(result_df, "queue", "bucket", "actual", "baseline") == [
        (
            queue,
            hour,
            hourly_counts.get((queue, hour), 0),
            hourly_counts.get((queue, hour - timedelta(7)), 0),
        )
        for queue in sorted(set(builds.queue[builds.start_time < FORECAST_START]))
        for hour in hours
    ]

    error, baseline_error = (
        (predicted - forecast.actual).abs().sum()
        for predicted in (forecast.forecast, forecast.baseline)
    )
    assert (forecast.forecast >= 0).all() and error < 0.85 * baseline_error
    metrics = rows(read_committed_table(spark, str(tmp_path), "quality"))
    assert_same_rows(metrics, [(forecast.actual.sum(), error, baseline_error)])

    train_only_forecast_df = forecast_load(
        read_builds(spark, sample_dir).where(f"start_time < '{FORECAST_START}'"),
        FORECAST_START,
    )
    assert_same_rows(
        rows(train_only_forecast_df, "queue", "bucket", "forecast"),
        rows(result_df, "queue", "bucket", "forecast"),
    )


def test_job_clusters_have_low_within_cluster_variance(spark, sample_dir, tmp_path):
    result_df = predictions.job_clusters(spark, sample_dir, str(tmp_path))
    expected_profiles = [
        (
            job,
            len(builds),
            (builds.result == "FAILURE").mean(),
            builds.duration_sec.median(),
        )
        for job, builds in read_stored_builds(sample_dir).groupby("job")
    ]
    assert_same_rows(rows(result_df.drop("cluster")), expected_profiles)

    jobs = to_pandas(result_df)
    features = np.column_stack(
        [np.log(jobs.builds), jobs.failure_share, np.log1p(jobs.median_sec)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[jobs.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == jobs.cluster).mean() >= 0.95
    assert ((features - centroids[jobs.cluster]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()
    cluster_sizes = rows(
        read_committed_table(spark, str(tmp_path), "centres"), "cluster", "jobs"
    )
    assert dict(cluster_sizes) == jobs.cluster.value_counts().to_dict()


def test_failures_are_attributed_to_injected_causes(spark):
    rng, builds, injected_causes = Random(4), [], {}
    for change in range(600):
        for job in range(6):
            agent = rng.randrange(12)
            cause_flags = {
                "change": change % 25 == 3 and rng.random() < 0.95,
                "agent": agent == 0 and rng.random() < 0.6,
                "job": job == 2 and 200 <= change < 260,
                "chance": rng.random() < 0.05,
            }
            causes = [cause for cause, triggered in cause_flags.items() if triggered]
            start = to_datetime("2025-09-01") + timedelta(minutes=30 * change)
            result = "FAILURE" if causes else "SUCCESS"
            builds.append(
                record(
                    change,
                    result,
                    start,
                    job=str(job),
                    agent=str(agent),
                    change_id=str(change),
                )
            )
            if causes:
                injected_causes[str(job), change] = causes
    builds.append(record(1, "FAILURE", job="alone", agent=None))
    injected_causes["alone", 1] = ["chance"]

    attributions = to_pandas(
        attribute_failures(make_history_df(spark, builds))
    ).set_index(["job", "number"])
    assert sorted(attributions.index) == sorted(injected_causes)
    assert np.allclose(
        attributions[[f"{cause}_share" for cause in CAUSES]].to_numpy().sum(axis=1), 1
    )
    for cause in CAUSES:
        assert (
            np.mean(
                [
                    attributions.cause[key] == cause
                    for key, causes in injected_causes.items()
                    if causes == [cause]
                ]
            )
            > 0.8
        )


def test_flags_injected_anomalies_but_not_low_weekend_volume(spark, tmp_path):
    rng, builds = Random(5), []
    anomaly_days = {"busy": 21, "silent": 22, "failing": 23, "slow": 24}
    for job in [*anomaly_days, "steady"]:
        for day in (
            AS_OF.replace(hour=0) - timedelta(days_ago) for days_ago in range(50)
        ):
            anomaly = (
                job if (day.month, day.day) == (10, anomaly_days.get(job)) else None
            )
            baseline_count = (
                3
                if day.weekday() >= 5 or day.date() == AS_OF.date()
                else rng.randint(17, 23)
            )
            for _ in range({"busy": 70, "silent": 0}.get(anomaly, baseline_count)):
                result = (
                    "FAILURE"
                    if rng.random() < (0.8 if anomaly == "failing" else 0.1)
                    else "SUCCESS"
                )
                seconds = rng.randint(500, 700) * (2 if anomaly == "slow" else 1)
                builds.append(record(len(builds), result, day, seconds, job))
    builds += [record(n, "FAILURE", job="too young to judge") for n in range(50)]
    builds.append(record(len(builds), start="2025-01-06", job="steady"))

    anomalies_df = predictions.report_anomalies(
        spark, write_tables(tmp_path, build_history=builds), f"{tmp_path}/out"
    )
    assert set(
        rows(read_committed_table(spark, f"{tmp_path}/out", "unjudged"), "job")
    ) == {("too young to judge",)}
    assert rows(anomalies_df.selectExpr("job", "day(day)", "metric", "direction")) == [
        ("busy", 21, "builds", "high"),
        ("failing", 23, "failure_pct", "high"),
        ("silent", 22, "builds", "low"),
        ("slow", 24, "p50_minutes", "high"),
    ]


def test_anomaly_detection_trains_on_full_history_and_flags_future_dates(
    spark, tmp_path
):
    builds = [record(n, start="2024-08-04") for n in range(600)]
    builds += [
        record(600 + n, "FAILURE", ["2025-10-22", "2025-10-31"][n % 2])
        for n in range(40)
    ]
    anomalies_df = predictions.report_anomalies(
        spark, write_tables(tmp_path, build_history=builds)
    )
    assert rows(
        anomalies_df.where("metric = 'failure_pct'").selectExpr("day(day)")
    ) == [(22,), (31,)]


def test_load_forecast_uses_older_weeks_and_is_robust_to_isolated_old_build(spark):
    ages_by_queue = {
        "steady": [1, 2, 3] * 50,
        "stray": [1, 2, 3] * 50 + [40],
        "paused": [8, 9] * 50,
    }
    starts = [
        (queue, FORECAST_START - timedelta(weeks=age))
        for queue, ages in ages_by_queue.items()
        for age in ages
    ]
    builds = [
        record(n, start=start, queue=queue) for n, (queue, start) in enumerate(starts)
    ]
    forecast = dict(
        rows(
            forecast_load(make_history_df(spark, builds), FORECAST_START)
            .groupBy("queue")
            .sum("forecast")
        )
    )
    decay_weights = [0.85**age for age in range(1, 10)]
    expected = {
        "steady": 50,
        "stray": 50,
        "paused": 50 * sum(decay_weights[7:]) / sum(decay_weights),
    }
    assert forecast == pytest.approx(expected, rel=0.01)
