"""Predict a successful build's duration from its job's median, adjusted for agent effect and recent job drift."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from buildtally.functions.builds import HAS_AGENT, SUCCEEDED
from buildtally.functions.clock import DAY
from buildtally.models.track_record import (
    smoothed_mean,
    compute_history_features,
    join_history_features,
)
from buildtally.operators.frames import with_columns, summarize
from buildtally.operators.joins import salted_join
from buildtally.operators.percentiles import compute_duration_percentiles
from buildtally.sinks.layout import save
from buildtally.workspace import checkpoint

# Residual cap in log seconds, which limits the influence of builds that hung or ended early.
_MAX_RESIDUAL = 0.9
_AGENT_PRIOR_BUILDS = 3
_DEFAULT_DURATION_SEC = 600.0


def select_training_builds(builds: DataFrame) -> DataFrame:
    """Select successful builds with a positive duration, keeping only the columns the model needs."""
    valid_builds = builds.filter(f"{SUCCEEDED} AND duration_sec > 0")
    return valid_builds.selectExpr(
        "job", "number", "agent", "start_time", "end_time", "duration_sec"
    )


@dataclass(frozen=True)
class DurationModel:
    """`medians` holds median seconds per job (a null job is the global median); `agents` holds log-scale effects."""

    medians: DataFrame
    agents: DataFrame

    @staticmethod
    def fit(training_builds: DataFrame, path: str) -> None:
        """Fit the model and save it as two tables."""
        rollup_rows = training_builds.selectExpr(
            "explode(array(job, NULL)) AS job", "duration_sec"
        )
        medians = save(
            compute_duration_percentiles(rollup_rows, ["job"], median_sec=50),
            f"{path}/medians",
        )
        with_medians = salted_join(
            training_builds.filter(HAS_AGENT), medians, ["job"], "number"
        )
        agent_effect = f"sum({_clip_residual('ln(duration_sec / median_sec)')}) / (count(*) + {_AGENT_PRIOR_BUILDS})"
        summarize(with_medians, ["agent"], agent_effect=agent_effect).write.parquet(
            f"{path}/agents"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DurationModel":
        """Load the model saved at `path`."""
        return cls(
            spark.read.schema("job string, median_sec double").parquet(
                f"{path}/medians"
            ),
            spark.read.schema("agent string, agent_effect double").parquet(
                f"{path}/agents"
            ),
        )

    def predict(
        self, successful_builds: DataFrame, predicate: str = "true"
    ) -> DataFrame:
        """Return `predicted_sec` and the median-only `baseline_sec` for the builds matching `predicate`.

        The other builds are used only to estimate each job's drift as of a matching build's start time.
        """
        global_row = self.medians.filter("job IS NULL").first()
        with_baselines = salted_join(
            successful_builds, self.medians, ["job"], "number", "left"
        )
        with_baselines = with_columns(
            salted_join(with_baselines, self.agents, ["agent"], "number", "left"),
            baseline_sec=f"coalesce(median_sec, {global_row.median_sec if global_row else _DEFAULT_DURATION_SEC}d)",
            agent_effect="coalesce(agent_effect, 0)",
        )
        residual = "ln(duration_sec / baseline_sec) - agent_effect"
        with_residuals = checkpoint(
            with_columns(
                with_baselines,
                surprise=f"IF(median_sec IS NULL, {residual}, {_clip_residual(residual)})",
            )
        )
        drift_features = compute_history_features(
            with_residuals, "job", "surprise", ever=None, lately=4 * DAY
        )
        drift = smoothed_mean("lately", smoothed_mean("ever", "0", 0.5), 1)
        return join_history_features(
            with_residuals.filter(predicate), drift_features
        ).selectExpr(
            "job",
            "number",
            "duration_sec",
            f"baseline_sec * exp(agent_effect + {drift}) AS predicted_sec",
            "baseline_sec",
        )


def evaluate_duration_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of the median baseline."""
    return summarize(
        predictions,
        [],
        builds="count(*)",
        log_error="avg(abs(ln(predicted_sec / duration_sec)))",
        baseline_log_error="avg(abs(ln(baseline_sec / duration_sec)))",
    )


def _clip_residual(residual: str) -> str:
    return f"greatest(-{_MAX_RESIDUAL}d, least({_MAX_RESIDUAL}d, {residual}))"
