"""Queries on changes under review, across all the jobs that test them."""

from pyspark.sql import DataFrame, SparkSession

from buildtally.operators import breakages, changes, selection
from buildtally.plans import shared_sql as sql
from buildtally.sources.tables import read_builds


def change_lead_time(
    spark: SparkSession, data_dir: str, gate: str = "gate"
) -> DataFrame:
    """Compute each change's build cost and its lead time from first build to passing the gate."""
    return changes.change_lead_time(read_builds(spark, data_dir), gate)


CHANGE_LEAD_TIME_SQL = f"""
WITH {sql.BUILDS},
marked AS (
    SELECT *, queue = 'gate'
        AND row_number() OVER (PARTITION BY change_id, job, queue ORDER BY start_time DESC, number DESC) = 1 AS decides
    FROM builds WHERE change_id <> ''
)
SELECT change_id, count(*) AS builds, count(DISTINCT job) AS jobs, count(*) FILTER (result = 'FAILURE') AS failures,
    sum(duration_sec)::BIGINT AS machine_sec, min(start_time) AS first_start,
    CASE WHEN bool_and(result = 'SUCCESS') FILTER (decides) THEN max(end_time) FILTER (decides) END AS passed_at,
    date_diff('second', first_start, passed_at) AS lead_sec
FROM marked GROUP BY change_id
"""


def change_rounds(
    spark: SparkSession, data_dir: str, pause_sec: int = 600
) -> DataFrame:
    """Sessionize each change's builds into test rounds, and identify the last job to finish in each round."""
    return changes.change_rounds(read_builds(spark, data_dir), pause_sec)


CHANGE_ROUNDS_SQL = f"""
WITH {sql.BUILDS},
paused AS (
    SELECT *, start_time - lag(start_time) OVER (PARTITION BY change_id, queue ORDER BY start_time) AS pause
    FROM builds WHERE change_id <> ''
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 600 SECOND)
        OVER (PARTITION BY change_id, queue ORDER BY start_time) AS round_no
    FROM paused
)
SELECT change_id, queue, round_no::INTEGER AS round_no, count(*) AS builds, min(start_time) AS started_at,
    max(end_time) AS ended_at, bool_and(result = 'SUCCESS') AS passed,
    first(job ORDER BY end_time DESC, job) AS last_job
FROM numbered GROUP BY change_id, queue, round_no
"""


def job_cofailures(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find pairs of jobs that fail on the same changes, which suggests a shared cause or redundant checks."""
    return changes.job_cofailures(read_builds(spark, data_dir), min_shared)


JOB_COFAILURES_SQL = f"""
WITH {sql.BUILDS},
runs AS (SELECT job, change_id, bool_or(result = 'FAILURE') AS failed FROM decided WHERE change_id <> '' GROUP BY ALL)
SELECT a.job AS job_a, b.job AS job_b, count(*) AS both_ran, count(*) FILTER (a.failed) AS failed_a,
    count(*) FILTER (b.failed) AS failed_b, count(*) FILTER (a.failed AND b.failed) AS both_failed,
    both_failed / (failed_a + failed_b - both_failed) AS overlap
FROM runs a JOIN runs b ON a.change_id = b.change_id AND a.job < b.job
GROUP BY a.job, b.job HAVING both_failed >= 3
"""


def breakage_suspects(
    spark: SparkSession, data_dir: str, gate: str = "gate"
) -> DataFrame:
    """For each job breakage on a branch, find the changes that passed the gate since the last successful build."""
    return breakages.breakage_suspects(read_builds(spark, data_dir), gate)


BREAKAGE_SUSPECTS_SQL = f"""
WITH {sql.BUILDS},
broken AS (
    SELECT job, number, project, branch, start_time AS broken_at,
        lag(number) OVER line AS good_number, lag(start_time) OVER line AS good_at
    FROM decided WHERE queue IN ('post', 'periodic') AND project IS NOT NULL AND branch IS NOT NULL
    WINDOW line AS (PARTITION BY job, project, branch ORDER BY start_time, number)
    QUALIFY result = 'FAILURE' AND lag(result) OVER line = 'SUCCESS'
),
merges AS (
    SELECT DISTINCT change_id, project, branch, passed_at
    FROM builds JOIN ({CHANGE_LEAD_TIME_SQL}) USING (change_id) WHERE queue = 'gate'
)
SELECT b.*, count(change_id) AS suspects, first(change_id ORDER BY passed_at, change_id) AS first_suspect,
    last(change_id ORDER BY passed_at, change_id) AS last_suspect
FROM broken b LEFT JOIN merges m
    ON b.project = m.project AND b.branch = m.branch AND passed_at > good_at AND passed_at <= broken_at
GROUP BY ALL
"""


def check_job_selection(
    spark: SparkSession, data_dir: str, queue: str = "check"
) -> DataFrame:
    """Rank each project's check jobs by additional failing changes detected per unit of machine time."""
    return selection.check_job_selection(read_builds(spark, data_dir), queue)
