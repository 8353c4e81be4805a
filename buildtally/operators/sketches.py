"""Approximate statistics from bounded-size sketches that can be stored per day and merged later."""

from math import log

from pyspark.sql import DataFrame

from buildtally.functions.builds import HAS_CHANGE
from buildtally.functions.clock import to_date, week_start
from buildtally.operators.frames import with_columns, aggregate_grouping_sets, summarize
from buildtally.operators.percentiles import rank_histogram
from buildtally.operators.stats import filter_successful_builds

# Growth factor between consecutive duration bins. A bin's midpoint is within 1% of every value in the
# bin, and about 2,200 bins cover all 64-bit durations (Masson, Rim and Lee, "DDSketch", 2019).
BIN_GROWTH = 1.02
_ZERO_BIN = -1

# 2^15 registers give a standard error of 0.6% using at most 32 kB.
_HLL_BITS = 15


def estimate_duration_percentiles(
    builds: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each job's p50, p90 and p99 successful build durations in seconds, to within `rank_error`."""
    percentiles_expr = f"percentile_approx(duration_sec, array(0.5, 0.9, 0.99), {round(1 / rank_error)})"
    per_job = summarize(
        filter_successful_builds(builds),
        ["job"],
        successes="count(*)",
        estimates=percentiles_expr,
    )
    return per_job.selectExpr(
        "job",
        "successes",
        "estimates[0] AS p50_sec",
        "estimates[1] AS p90_sec",
        "estimates[2] AS p99_sec",
    )


def duration_summaries(builds: DataFrame) -> DataFrame:
    """Build a sketch per job and day, where `bins` maps each logarithmic duration bin to its successful build count."""
    duration_bin = (
        f"IF(duration_sec = 0, {_ZERO_BIN}, int(ln(duration_sec) / {log(BIN_GROWTH)}d))"
    )
    counts = summarize(
        filter_successful_builds(builds).filter("duration_sec >= 0"),
        ["job", f"{to_date('start_time')} AS day", f"{duration_bin} AS bin"],
        builds="count(*)",
    )
    return summarize(
        counts,
        ["job", "day"],
        bins="map_from_entries(collect_list(struct(bin, builds)))",
    )


def estimate_weekly_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate p50 and p90 durations in seconds per job and week. Rows with a null job cover all jobs."""
    keys = ["job", "week"]
    bins = sketches.selectExpr(
        "job", f"{week_start('day')} AS week", "explode(bins) AS (bin, builds)"
    )
    rollup_bins = bins.selectExpr(
        "explode(array(job, NULL)) AS job", "week", "bin", "builds"
    )
    merged = summarize(rollup_bins, [*keys, "bin"], builds="sum(builds)")

    def estimate_percentile(percent: int) -> str:
        percentile_bin = f"min(IF(reached * 100 >= population * {percent}, bin, NULL))"
        return f"IF({percentile_bin} = {_ZERO_BIN}, 0, pow({BIN_GROWTH}, {percentile_bin} + 0.5))"

    return summarize(
        rank_histogram(merged, keys, "bin", "builds"),
        keys,
        successes="sum(builds)",
        p50_sec=estimate_percentile(50),
        p90_sec=estimate_percentile(90),
    )


def change_summaries(builds: DataFrame) -> DataFrame:
    """Per queue and day, count the builds that have a change ID and build a HyperLogLog `sketch` of those IDs."""
    return summarize(
        builds.filter(HAS_CHANGE),
        ["queue", f"{to_date('start_time')} AS day"],
        builds="count(*)",
        sketch=f"hll_sketch_agg(change_id, {_HLL_BITS})",
    )


def estimate_distinct_changes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct changes per queue and week, per queue, per week and overall. Null keys mark rolled-up totals."""
    return aggregate_grouping_sets(
        with_columns(sketches, week=week_start("day")),
        [["queue", "week"], ["queue"], ["week"], []],
        builds="coalesce(sum(builds), 0)",
        changes="hll_sketch_estimate(hll_union_agg(sketch))",
    ).drop("level")
