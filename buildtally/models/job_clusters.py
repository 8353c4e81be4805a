"""Cluster jobs by build volume, failure rate and duration."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buildtally.functions.builds import FAILED
from buildtally.operators.frames import with_columns, summarize
from buildtally.operators.percentiles import percentile, rank_durations
from buildtally.workspace import checkpoint

_FEATURE_EXPRESSIONS = {
    "log_builds": "ln(builds)",
    "failure_share": "failure_share",
    "log_sec": "log1p(greatest(median_sec, 0))",
}
_SMALL_DATASET_THRESHOLD = 100


def build_job_profiles(builds: DataFrame) -> DataFrame:
    """Compute each job's build count, failure rate and exact median duration."""
    return summarize(
        rank_durations(builds, ["job"], failures=f"count_if({FAILED})"),
        ["job"],
        builds="sum(builds)",
        failure_share="sum(failures) / sum(builds)",
        median_sec=percentile("duration_sec", 50),
    )


def cluster_jobs(
    profiles: DataFrame, max_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each job a `cluster` using k-means on the three features, standardized to mean 0 and variance 1.

    MLlib fails when initialization finds fewer than k centres. To avoid this, k is capped at the number of
    distinct points, and small datasets use one initialization step per centre.
    """
    profiles = checkpoint(profiles)
    stat_exprs = {
        name: f"struct(avg({feature}), stddev_pop({feature}))"
        for name, feature in _FEATURE_EXPRESSIONS.items()
    }
    summary = summarize(
        profiles,
        [],
        points=f"count(DISTINCT {', '.join(_FEATURE_EXPRESSIONS.values())})",
        **stat_exprs,
    )
    distinct_count, *feature_stats = summary.first()
    num_clusters = min(max_clusters, distinct_count)
    if num_clusters < 2:
        return with_columns(profiles, cluster="0")
    scaled_exprs = (
        f"({feature} - {mean}d) / {stddev}d" if stddev > 1e-12 else "0d"
        for feature, (mean, stddev) in zip(_FEATURE_EXPRESSIONS.values(), feature_stats)
    )
    features = profiles.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_exprs)})"))
    )
    init_steps = num_clusters if distinct_count < _SMALL_DATASET_THRESHOLD else 2
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=init_steps,
        maxIter=50,
        tol=0.01,
        predictionCol="cluster",
    )
    return kmeans.fit(features).transform(features).drop("features")


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size and its centre in the original units: builds, failure rate and seconds."""
    return summarize(
        clustered,
        ["cluster"],
        jobs="count(*)",
        builds=f"exp(avg({_FEATURE_EXPRESSIONS['log_builds']}))",
        failure_share="avg(failure_share)",
        median_sec=f"expm1(avg({_FEATURE_EXPRESSIONS['log_sec']}))",
    )
