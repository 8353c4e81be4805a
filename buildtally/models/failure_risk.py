"""Predict build failure probability with logistic regression on historical queue, job and agent failure rates."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

from buildtally.functions.builds import SUCCEEDED_OR_FAILED, FAILED
from buildtally.functions.clock import DAY, HOUR
from buildtally.models.track_record import (
    smoothed_mean,
    compute_history_features,
    join_history_features,
)
from buildtally.operators.frames import ROWS_THROUGH_CURRENT, with_columns, summarize
from buildtally.operators.joins import SALTS
from buildtally.workspace import checkpoint

# Maps each failure rate to (prior, prior weight). Rates based on few builds are smoothed towards the broader prior.
_RATE_PRIORS = {
    "queue": ("0.5d", 2),
    "job": ("queue_rate", 10),
    "job_day": ("job_rate", 4),
    "job_hours": ("job_rate", 2),
    "agent": ("queue_rate", 20),
    "agent_hours": ("agent_rate", 2),
}
_RISK_BINS = 10_000


def build_risk_features(builds: DataFrame) -> DataFrame:
    """Return each successful or failed build's `failed` label and the `log_odds` of failure rates as of its start."""
    labeled_builds = checkpoint(
        builds.filter(SUCCEEDED_OR_FAILED).selectExpr(
            "job",
            "number",
            "agent",
            "queue",
            "start_time",
            "end_time",
            f"{FAILED} AS failed",
        )
    )
    queue_stats = compute_history_features(
        labeled_builds, "queue", "failed", queue=None
    )
    job_stats = compute_history_features(
        labeled_builds, "job", "failed", job=None, job_day=DAY, job_hours=3 * HOUR
    )
    agent_stats = compute_history_features(
        labeled_builds, "agent", "failed", agent=None, agent_hours=3 * HOUR
    )
    enriched = join_history_features(
        join_history_features(
            join_history_features(labeled_builds, queue_stats, SALTS), job_stats
        ),
        agent_stats,
    )
    rates = enriched.selectExpr(
        "*",
        *(
            f"{smoothed_mean(name, *prior)} AS {name}_rate"
            for name, prior in _RATE_PRIORS.items()
        ),
    )
    log_odds = ", ".join(
        f"ln({name}_rate / (1 - {name}_rate))" for name in _RATE_PRIORS
    )
    return rates.selectExpr(
        "job", "number", "start_time", "failed", f"array({log_odds}) AS log_odds"
    )


def fit_risk_model(features: DataFrame, path: str) -> None:
    """Fit the model in a small number of iterations and save it to `path`.

    One synthetic success and one synthetic failure with zero log-odds act as a prior, so the fit is defined
    for any training set, even one without failures.
    """
    prior_rows = features.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1", f"array_repeat(0d, {len(_RATE_PRIORS)})"
    )
    training = _with_feature_vector(
        features.selectExpr("failed", "log_odds").union(prior_rows)
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-4, maxIter=10, tol=1e-2
    )
    regression.fit(with_columns(training, label="double(failed)")).save(path)


def score_risk(features: DataFrame, path: str) -> DataFrame:
    """Predict each build's failure `risk` with the model saved at `path`."""
    scored = GeneralizedLinearRegressionModel.load(path).transform(
        _with_feature_vector(features)
    )
    return scored.selectExpr("job", "number", "failed", "prediction AS risk")


def evaluate_risk_model(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, the model's MSE and the MSE of always predicting the training failure rate.

    The ROC curve is computed over a fixed number of risk bins to avoid a global sort of the builds.
    """
    base_rate = training.selectExpr("coalesce(avg(double(failed)), 0.5)").first()[0]
    risk_bins = summarize(
        scored,
        [f"floor(risk * {_RISK_BINS}) AS level"],
        failures="double(count_if(failed))",
        successes="double(count_if(NOT failed))",
        error="sum(pow(risk - double(failed), 2))",
    )
    total_builds = "sum(failures + successes)"
    return summarize(
        with_columns(
            risk_bins,
            outranked=f"sum(successes) OVER (ORDER BY level {ROWS_THROUGH_CURRENT}) - successes / 2",
        ),
        [],
        builds=f"bigint(coalesce({total_builds}, 0))",
        roc_area="try_divide(sum(failures * outranked), sum(failures) * sum(successes))",
        squared_error=f"sum(error) / {total_builds}",
        baseline_squared_error=f"sum(failures * {(1 - base_rate) ** 2}d + successes * {base_rate**2}d) / {total_builds}",
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn("features", array_to_vector(features["log_odds"]))
