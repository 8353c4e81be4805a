"""Tests for intermediate storage paths and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from buildtally.errors import BuildtallyError
from buildtally.workspace import unique_temp_path, get_shared_folder, run_concurrently
from tests.support import Stop


def session(master, **conf):
    """Return a stub SparkSession, since a process can only use one Spark master at a time."""
    dirs = [None]
    sc = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_temp_paths_are_unique_and_use_configured_checkpoint_dir():
    cluster_session = session(
        "yarn", **{"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    first_path = unique_temp_path(cluster_session, "report")
    second_path = unique_temp_path(cluster_session, "report")
    assert first_path != second_path and first_path.startswith(
        "hdfs://cluster/shared/buildtally/report-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(BuildtallyError, match="spark.checkpoint.dir"):
        get_shared_folder(session(master))


def test_local_session_sets_and_reuses_checkpoint_dir():
    local_session = session("local[2]")
    assert (
        get_shared_folder(local_session)
        == get_shared_folder(local_session)
        == local_session.sparkContext.getCheckpointDir()
    )


def test_concurrent_actions_inherit_job_group_and_finish_when_one_fails(spark):
    sc, job_group_ids = spark.sparkContext, []

    def fail():
        raise Stop

    sc.setLocalProperty("spark.jobGroup.id", "refresh")
    try:
        with pytest.raises(Stop):
            run_concurrently(
                spark,
                fail,
                lambda: job_group_ids.append(sc.getLocalProperty("spark.jobGroup.id")),
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_group_ids == ["refresh"]
