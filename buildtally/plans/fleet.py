"""Queries on build agent health, speed and load."""

from pyspark.sql import DataFrame, SparkSession

from buildtally.operators import agents, capacity
from buildtally.plans import shared_sql as sql
from buildtally.sources.tables import read_builds


def fleet_agent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily build statistics for each agent across all of its jobs."""
    return agents.fleet_agent_daily(read_builds(spark, data_dir))


FLEET_AGENT_DAILY_SQL = f"""
WITH {sql.BUILDS}
SELECT agent, start_time::DATE AS day, count(DISTINCT job) AS jobs, {sql.OUTCOME_COUNTS},
    100 * failure / nullif(success + failure, 0) AS failure_pct,
    quantile_cont(duration_sec, 0.9) FILTER (result = 'SUCCESS') AS p90_sec
FROM known WHERE agent IS NOT NULL GROUP BY agent, day
"""


def agent_failure_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unhealthy agents by comparing their failures with those expected from the same jobs on other agents."""
    return agents.agent_failure_excess(read_builds(spark, data_dir))


AGENT_FAILURE_EXCESS_SQL = f"""
WITH {sql.BUILDS},
compared AS (
    SELECT *, count(*) OVER whole - count(*) OVER own AS elsewhere,
        count(*) FILTER (result = 'FAILURE') OVER whole - count(*) FILTER (result = 'FAILURE') OVER own AS failed_there
    FROM decided WHERE agent IS NOT NULL
    WINDOW whole AS (PARTITION BY job), own AS (PARTITION BY job, agent)
)
SELECT agent, count(*) AS builds, count(*) FILTER (result = 'FAILURE') AS failures,
    sum(failed_there / elsewhere) AS expected, failures / nullif(expected, 0) AS ratio
FROM compared WHERE elsewhere > 0 GROUP BY agent
"""


def agent_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agent pools: connected components of agents linked by shared jobs."""
    return agents.agent_pools(read_builds(spark, data_dir))


AGENT_POOLS_SQL = f"""
WITH RECURSIVE {sql.BUILDS},
pairs AS (SELECT DISTINCT job, agent FROM builds WHERE agent IS NOT NULL),
links AS MATERIALIZED (SELECT DISTINCT a.agent AS here, b.agent AS there FROM pairs a JOIN pairs b USING (job)),
reach(agent, origin) AS (
    SELECT agent, agent FROM pairs UNION SELECT there, origin FROM reach JOIN links ON here = agent WHERE origin < there
),
members AS (SELECT agent, min(origin) AS pool FROM reach GROUP BY agent)
SELECT * FROM members JOIN (
    SELECT pool, count(DISTINCT agent) AS agents, count(DISTINCT job) AS jobs FROM members JOIN pairs USING (agent)
    GROUP BY pool
) USING (pool)
"""


def agent_speed_factors(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate each agent's duration factor, controlling for job mix to distinguish slow agents from slow jobs."""
    return agents.agent_speed_factors(read_builds(spark, data_dir), iterations)


def _alternating_means_sql(step: int) -> str:
    return f"""
jobs_{step} AS (SELECT job, avg(y - effect) AS effect FROM timed JOIN agents_{step - 1} USING (agent) GROUP BY job),
agents_{step} AS MATERIALIZED (
    SELECT agent, count(*) AS builds, avg(y - effect) AS effect FROM timed JOIN jobs_{step} USING (job) GROUP BY agent
)"""


AGENT_SPEED_FACTORS_SQL = f"""
WITH {sql.BUILDS},
timed AS MATERIALIZED (
    SELECT job, agent, ln(duration_sec) AS y FROM builds
    WHERE result = 'SUCCESS' AND agent IS NOT NULL AND duration_sec > 0
),
agents_0 AS (SELECT DISTINCT agent, 0 AS effect FROM timed),
{",".join(map(_alternating_means_sql, range(1, 11)))}
SELECT agent, builds, exp(effect) AS factor FROM agents_10
"""


def agent_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's daily busy time, counting overlapping build intervals once."""
    return capacity.agent_busy_time(read_builds(spark, data_dir))


AGENT_BUSY_TIME_SQL = f"""
WITH {sql.BUILDS},
pieces AS (
    SELECT agent, day, epoch(greatest(start_time, day)) AS since, epoch(least(end_time, day + INTERVAL 1 DAY)) AS until
    FROM (
        SELECT *, unnest(range(date_trunc('day', start_time), end_time, INTERVAL 1 DAY)) AS day FROM builds
        WHERE agent IS NOT NULL AND end_time > start_time
    )
),
covered AS (
    SELECT *, max(until)
        OVER (PARTITION BY agent, day ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM pieces
)
SELECT agent, day::DATE AS day, count(*) AS builds, sum(until - since)::BIGINT AS build_sec,
    sum(greatest(0, until - greatest(since, busy_until)))::BIGINT AS busy_sec
FROM covered GROUP BY ALL
"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly peak of concurrent builds across the fleet, for capacity planning."""
    return capacity.peak_concurrency(read_builds(spark, data_dir))


PEAK_CONCURRENCY_SQL = f"""
WITH {sql.BUILDS},
spans AS (SELECT * FROM builds WHERE end_time > start_time),
steps AS (
    SELECT start_time AS instant, 1 AS step FROM spans
    UNION ALL SELECT end_time, -1 FROM spans
    UNION ALL SELECT unnest(range(date_trunc('hour', min(start_time)), max(end_time), INTERVAL 1 HOUR)), 0 FROM spans
)
SELECT date_trunc('hour', instant) AS bucket, max(level)::BIGINT AS peak,
    first(instant ORDER BY level DESC, instant) AS peak_at
FROM (SELECT instant, sum(step) OVER (ORDER BY instant) AS level FROM steps)
GROUP BY bucket HAVING peak > 0
"""


def agent_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether builds fail more often or run longer when their agent is already busy."""
    return capacity.agent_contention(read_builds(spark, data_dir))


AGENT_CONTENTION_SQL = f"""
WITH {sql.BUILDS},
crowded AS (
    SELECT b.line_id, b.agent, b.result, b.duration_sec, count(o.line_id) AS others
    FROM builds b LEFT JOIN builds o
        ON o.agent = b.agent AND o.line_id <> b.line_id AND o.start_time <= b.start_time AND o.end_time > b.start_time
    WHERE b.agent IS NOT NULL GROUP BY ALL
)
SELECT agent, others, count(*) AS builds, count(*) FILTER (result = 'FAILURE') AS failures,
    avg(duration_sec) FILTER (result = 'SUCCESS') AS success_sec_avg
FROM crowded GROUP BY ALL
"""


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load and failures by queue, weekday and hour, for scheduling maintenance and periodic jobs."""
    return capacity.weekly_load_profile(read_builds(spark, data_dir))


WEEKLY_LOAD_PROFILE_SQL = f"""
WITH {sql.BUILDS},
cells AS (
    SELECT q.queue, d::INTEGER AS weekday, h::INTEGER AS hour, count(number) AS builds,
        count(*) FILTER (result = 'FAILURE') AS failures, coalesce(sum(duration_sec), 0)::BIGINT AS machine_sec
    FROM (SELECT *, unnest(range(24)) AS h FROM (SELECT DISTINCT queue, unnest(range(1, 8)) AS d FROM builds)) q
    LEFT JOIN builds b ON b.queue = q.queue AND isodow(start_time) = d AND hour(start_time) = h
    GROUP BY ALL
)
SELECT *, 100 * builds / sum(builds) OVER (PARTITION BY queue) AS share_pct FROM cells
"""
