"""Models trained on build history. Predictive models are evaluated on later builds and write `quality` metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.literals import timestamp_literal
from buildtally.models import anomalies, failure_risk
from buildtally.models.duration import (
    DurationModel,
    evaluate_duration_model,
    select_training_builds,
)
from buildtally.models.failure_causes import attribute_failures
from buildtally.models.job_clusters import (
    compute_cluster_centres,
    cluster_jobs,
    build_job_profiles,
)
from buildtally.models.load_forecast import forecast_load, evaluate_forecast
from buildtally.operators.timeseries import DEFAULT_RANGE_HOURS
from buildtally.plans.defaults import AS_OF, FORECAST_START, TRAINING_END
from buildtally.sinks.batches import new_version
from buildtally.sinks.layout import save
from buildtally.sources.tables import read_builds
from buildtally.workspace import checkpoint, unique_temp_path


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train a failure risk model on features available at build start and score the holdout builds."""
    features = checkpoint(
        failure_risk.build_risk_features(read_builds(spark, data_dir))
    )
    train_df = features.filter(f"start_time < {timestamp_literal(training_end)}")
    holdout_df = features.filter(f"start_time >= {timestamp_literal(training_end)}")
    with new_version(
        spark, output_dir or unique_temp_path(spark, "failure-risk")
    ) as path_for:
        failure_risk.fit_risk_model(train_df, path_for("model"))
        scores = save(
            failure_risk.score_risk(holdout_df, path_for("model")), path_for("scores")
        )
        failure_risk.evaluate_risk_model(scores, train_df).write.parquet(
            path_for("quality")
        )
    return scores


def duration_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train a duration model on successful builds, using features available at build start, and score the holdout."""
    successes = checkpoint(select_training_builds(read_builds(spark, data_dir)))
    is_holdout = f"start_time >= {timestamp_literal(training_end)}"
    with new_version(
        spark, output_dir or unique_temp_path(spark, "duration")
    ) as path_for:
        DurationModel.fit(successes.filter(f"NOT {is_holdout}"), path_for("model"))
        predictions = save(
            DurationModel.load(spark, path_for("model")).predict(successes, is_holdout),
            path_for("predictions"),
        )
        evaluate_duration_model(predictions).write.parquet(path_for("quality"))
    return predictions.drop("baseline_sec")


def load_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = FORECAST_START,
) -> DataFrame:
    """Forecast a week of hourly build starts for each queue, for capacity planning."""
    with new_version(
        spark, output_dir or unique_temp_path(spark, "forecast")
    ) as path_for:
        forecast = save(
            forecast_load(read_builds(spark, data_dir), start), path_for("forecast")
        )
        evaluate_forecast(forecast).write.parquet(path_for("quality"))
    return forecast


def job_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, groups: int = 6
) -> DataFrame:
    """Cluster jobs by volume, failure rate and duration, and write each cluster's size and centre."""
    clustered_jobs = cluster_jobs(
        build_job_profiles(read_builds(spark, data_dir)), groups
    )
    with new_version(
        spark, output_dir or unique_temp_path(spark, "clusters")
    ) as path_for:
        compute_cluster_centres(clustered_jobs).write.parquet(path_for("centres"))
    return clustered_jobs


def failure_cause_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each failed build to its most likely cause: the change, the agent, a broken job or chance."""
    return attribute_failures(read_builds(spark, data_dir))


def report_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    range_hours: int = DEFAULT_RANGE_HOURS,
) -> DataFrame:
    """Flag report days whose volume, failure rate or duration deviates from the job's historical baseline.

    Jobs with insufficient history for a baseline are written to `unjudged`.
    """
    scores = checkpoint(
        anomalies.compute_daily_scores(read_builds(spark, data_dir), as_of, range_hours)
    )
    with new_version(
        spark, output_dir or unique_temp_path(spark, "anomalies")
    ) as path_for:
        anomalies.find_insufficient_history(scores).write.parquet(path_for("unjudged"))
    return anomalies.detect_anomalies(scores)
