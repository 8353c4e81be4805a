"""Fleet utilization and concurrency over time."""

from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import exact_percent
from buildtally.functions.builds import FAILED, HAS_AGENT, SUCCEEDED
from buildtally.functions.clock import DAY, HOUR, WEEK, from_seconds
from buildtally.operators.frames import with_columns, summarize, sum_exprs
from buildtally.operators.intervals import (
    explode_interval_events,
    count_running_builds,
    concurrency_expr,
)


def agent_busy_time(builds: DataFrame) -> DataFrame:
    """Compute total build seconds and busy seconds (at least one build running) per agent and day."""
    return summarize(
        count_running_builds(builds.filter(HAS_AGENT), ["agent"], DAY),
        ["agent", "slot"],
        day="date_from_unix_date(int(slot))",
        builds="sum(opened)",
        build_sec="sum(running * seconds)",
        busy_sec="sum(IF(running > 0, seconds, 0))",
    ).drop("slot")


def peak_concurrency(builds: DataFrame) -> DataFrame:
    """Compute fleet-wide peak build concurrency per clock hour and the time it was first reached."""
    return summarize(
        count_running_builds(builds, [], HOUR),
        ["slot"],
        bucket=from_seconds(f"slot * {HOUR}"),
        peak="max(running)",
        peak_at=from_seconds("min(struct(-running, at)).at"),
    ).drop("slot")


def agent_contention(builds: DataFrame) -> DataFrame:
    """Aggregate outcomes by agent and by `others`, the number of other builds running on it at build start."""
    event_totals = summarize(
        explode_interval_events(builds.filter(HAS_AGENT), DAY),
        ["agent", "slot", "at", "int(end_time > start_time) AS counts_itself"],
        step="sum(step)",
        builds="count_if(is_start)",
        failures=f"count_if(is_start AND {FAILED})",
        successes=f"count_if(is_start AND {SUCCEEDED})",
        success_sec=f"sum(IF(is_start AND {SUCCEEDED}, duration_sec, 0))",
    )
    start_events = with_columns(
        event_totals, others=f"{concurrency_expr(['agent'])} - counts_itself"
    ).filter("builds > 0")
    return summarize(
        start_events,
        ["agent", "others"],
        **sum_exprs("builds", "failures"),
        success_sec_avg="try_divide(sum(success_sec), sum(successes))",
    )


def weekly_load_profile(builds: DataFrame) -> DataFrame:
    """Compute each queue's load and failures for all 168 hours of the week. Weekday 1 is Monday."""
    hourly_stats = summarize(
        builds,
        ["queue", "weekday(start_time) * 24 + hour(start_time) AS cell"],
        builds="count(*)",
        failures=f"count_if({FAILED})",
        machine_sec="sum(duration_sec)",
    )
    queue_profiles = summarize(
        hourly_stats,
        ["queue"],
        week="map_from_entries(collect_list(struct(cell, struct(builds, failures, machine_sec))))",
        all_builds="sum(builds)",
    )
    return queue_profiles.selectExpr(
        "*", f"explode(sequence(0, {WEEK // HOUR - 1})) AS cell"
    ).selectExpr(
        "queue",
        "int(cell div 24 + 1) AS weekday",
        "cell % 24 AS hour",
        *(
            f"coalesce(week[cell].{metric}, 0) AS {metric}"
            for metric in ("builds", "failures", "machine_sec")
        ),
        f"coalesce({exact_percent('week[cell].builds', 'all_builds')}, 0) AS share_pct",
    )
