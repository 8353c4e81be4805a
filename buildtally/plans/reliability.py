"""Plans for job reliability and duration metrics and their trends."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buildtally.operators import durations, incidents, reliability, streaks
from buildtally.plans import shared_sql as sql
from buildtally.plans.defaults import AS_OF
from buildtally.sources.tables import read_builds, read_history


def project_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes and wasted machine time by project, branch and queue, with subtotals and a grand total."""
    return reliability.project_rollup(read_builds(spark, data_dir))


PROJECT_ROLLUP_SQL = f"""
WITH {sql.BUILDS}
SELECT (3 - grouping(project) - grouping(branch) - grouping(queue))::INTEGER AS level, project, branch, queue,
    {sql.OUTCOME_COUNTS}, coalesce(100 * failure / nullif(success + failure, 0), 0) AS failure_pct,
    count(DISTINCT job) AS jobs, coalesce(sum(duration_sec), 0)::BIGINT AS machine_sec,
    coalesce(sum(duration_sec) FILTER (result <> 'SUCCESS'), 0)::BIGINT AS wasted_sec
FROM known GROUP BY ROLLUP (project, branch, queue)
"""


def top_failing_jobs(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top `places` jobs by failure count for each day."""
    return reliability.top_failing_jobs(read_builds(spark, data_dir), places)


TOP_FAILING_JOBS_SQL = f"""
WITH {sql.BUILDS}
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY failure DESC, total, job))::INTEGER AS place,
    job, failure, total, 100 * failure / sum(failure) OVER (PARTITION BY day) AS share_pct
FROM (SELECT start_time::DATE AS day, job, count(*) AS total, {sql.OUTCOME_COUNTS} FROM decided GROUP BY ALL)
WHERE failure > 0 QUALIFY place <= 10
"""


def rolling_job_stats(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute each job's failure rate and p90 duration over a trailing window of `days`, across its full history."""
    return reliability.rolling_job_stats(read_builds(spark, data_dir), days)


ROLLING_JOB_STATS_SQL = f"""
WITH {sql.BUILDS},
calendar AS (
    SELECT job, unnest(generate_series(min(start_time)::DATE, max(start_time)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM decided GROUP BY job
)
SELECT c.job, day, count(*) FILTER (result = 'SUCCESS') AS success, count(*) FILTER (result = 'FAILURE') AS failure,
    100 * failure / nullif(success + failure, 0) AS failure_pct,
    quantile_cont(duration_sec, 0.9) FILTER (result = 'SUCCESS') AS p90_sec
FROM calendar c LEFT JOIN decided b ON b.job = c.job AND start_time::DATE BETWEEN day - 6 AND day
GROUP BY c.job, day
"""


def period_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 14
) -> DataFrame:
    """Compare each job's last `days` full days with the prior period to find duration or reliability regressions."""
    return reliability.period_comparison(
        read_history(spark, data_dir), as_of.date(), days
    )


PERIOD_COMPARISON_SQL = f"""
WITH {sql.BUILDS}
SELECT job, count(*) FILTER (age > 14) AS total_before, count(*) FILTER (age <= 14) AS total_after,
    100 * count(*) FILTER (age > 14 AND result = 'FAILURE') / nullif(total_before, 0) AS failure_pct_before,
    100 * count(*) FILTER (age <= 14 AND result = 'FAILURE') / nullif(total_after, 0) AS failure_pct_after,
    median(duration_sec) FILTER (age > 14 AND result = 'SUCCESS') AS p50_sec_before,
    median(duration_sec) FILTER (age <= 14 AND result = 'SUCCESS') AS p50_sec_after,
    p50_sec_after / nullif(p50_sec_before, 0) AS slowdown
FROM (SELECT *, ({sql.NOW})::DATE - start_time::DATE AS age FROM decided)
WHERE age BETWEEN 1 AND 28 GROUP BY job
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's streaks of consecutive failures and their time to recovery."""
    return streaks.failure_streaks(read_builds(spark, data_dir))


FAILURE_STREAKS_SQL = f"""
WITH {sql.BUILDS},
numbered AS (
    SELECT *, count(*) FILTER (result = 'SUCCESS')
        OVER (PARTITION BY job ORDER BY start_time, number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS streak
    FROM decided
)
SELECT job, first(number ORDER BY start_time, number) AS first_number,
    last(number ORDER BY start_time, number) FILTER (result = 'FAILURE') AS last_number,
    count(*) FILTER (result = 'FAILURE') AS failures, min(start_time) AS broken_at,
    max(end_time) FILTER (result = 'SUCCESS') AS fixed_at, date_diff('second', broken_at, fixed_at) AS repair_sec
FROM numbered GROUP BY job, streak HAVING failures > 0
"""


def flaky_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each job fails and then passes on a retry of the same change."""
    return streaks.flaky_jobs(read_builds(spark, data_dir))


FLAKY_JOBS_SQL = f"""
WITH {sql.BUILDS},
steps AS (
    SELECT *, lag(result) OVER runs AS previous, bool_or(result = 'FAILURE') OVER runs AS failed_so_far
    FROM decided WHERE change_id <> ''
    WINDOW runs AS (PARTITION BY job, change_id, queue ORDER BY start_time, number)
)
SELECT job, count(*) FILTER (previous IS NULL) AS series,
    count(DISTINCT (change_id, queue)) FILTER (previous IS NOT NULL) AS retried,
    count(DISTINCT (change_id, queue)) FILTER (failed_so_far AND result = 'SUCCESS') AS recovered,
    count(*) FILTER (previous <> result) AS flips,
    coalesce(sum(duration_sec) FILTER (previous IS NOT NULL), 0)::BIGINT AS retry_sec,
    100 * recovered / series AS recovered_pct
FROM steps GROUP BY job
"""


def failure_incidents(
    spark: SparkSession, data_dir: str, within_sec: int = 1800
) -> DataFrame:
    """Group failures into incidents when they are close in time and share a job, agent or change."""
    return incidents.failure_incidents(read_builds(spark, data_dir), within_sec)


FAILURE_INCIDENTS_SQL = f"""
WITH RECURSIVE {sql.BUILDS},
failed AS (SELECT * FROM builds WHERE result = 'FAILURE'),
traits AS (
    SELECT line_id, start_time, unnest(['job ' || job, 'agent ' || agent, 'change ' || nullif(change_id, '')]) AS trait
    FROM failed
),
links AS MATERIALIZED (
    SELECT DISTINCT a.line_id AS here, b.line_id AS there FROM traits a JOIN traits b USING (trait)
    WHERE abs(date_diff('second', a.start_time, b.start_time)) <= 1800
),
reach(line_id, origin) AS (
    SELECT line_id, line_id FROM failed
    UNION SELECT there, origin FROM reach JOIN links ON here = line_id WHERE origin < there
)
SELECT incident_id, count(*) AS failures, count(DISTINCT job) AS jobs, count(DISTINCT agent) AS agents,
    min(start_time) AS started_at, max(end_time) AS ended_at
FROM failed JOIN (SELECT line_id, min(origin) AS incident_id FROM reach GROUP BY line_id) USING (line_id)
GROUP BY incident_id
"""


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return builds whose duration far exceeds the median of their job's successful builds."""
    return durations.duration_outliers(read_builds(spark, data_dir))


DURATION_OUTLIERS_SQL = f"""
WITH {sql.BUILDS},
norms AS (
    SELECT job, median_sec, median(abs(duration_sec - median_sec)) AS mad_sec
    FROM (SELECT *, median(duration_sec) OVER (PARTITION BY job) AS median_sec FROM builds WHERE result = 'SUCCESS')
    GROUP BY job, median_sec HAVING count(*) >= 10 AND mad_sec > 0
)
SELECT job, number, result, agent, duration_sec, median_sec, mad_sec
FROM builds JOIN norms USING (job) WHERE duration_sec > median_sec + 6 * mad_sec
"""


def duration_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each job's history into segments of stable duration, at the days when a sustained shift occurred."""
    return durations.detect_duration_change_points(read_builds(spark, data_dir))
