"""Exact percentiles from histograms.

Rows are first counted per group and value, which allows partial aggregation before the shuffle and spreads a
skewed group across all tasks. Only one row per distinct value is then sorted. For durations in whole seconds,
that is bounded by the longest duration, regardless of the number of builds. Histograms also merge exactly,
so a finer level can be rolled up into a coarser one.
"""

from pyspark.sql import DataFrame

from buildtally.operators.frames import (
    ROWS_THROUGH_CURRENT,
    ROWS_UNBOUNDED,
    over,
    summarize,
)
from buildtally.operators.ordered import running_sums


def rank_histogram(
    histogram: DataFrame, keys: list[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the columns that `percentile` requires: `reached` (cumulative weight) and `population` (total weight)."""
    return histogram.selectExpr(
        "*",
        f"sum({weight_col}) {over(keys, value_col, ROWS_THROUGH_CURRENT)} AS reached",
        f"sum({weight_col}) {over(keys, value_col, ROWS_UNBOUNDED)} AS population",
    )


def rank_histogram_in_blocks(
    histogram: DataFrame,
    keys: list[str],
    value_col: str,
    weight_col: str,
    block_size: int,
) -> DataFrame:
    """Compute `rank_histogram` in blocks, for groups with too many distinct integer values for one task."""
    cumulative = running_sums(histogram, keys, value_col, [weight_col], block_size)
    return cumulative.withColumnsRenamed(
        {f"{weight_col}_so_far": "reached", f"{weight_col}_in_all": "population"}
    )


def percentile(value_col: str, percent: int) -> str:
    """Build an aggregate expression that interpolates a ranked histogram at zero-based position (n - 1) * percent / 100.

    The position is kept in integer hundredths and divided only once, so floating-point error does not
    affect later rounding. The result is null for a group with no weight.
    """
    scaled_position = f"(population - 1) * {percent:d}"
    lower = f"min(IF(reached > {scaled_position} div 100, {value_col}, NULL))"
    upper = f"min(IF(reached > ({scaled_position} + 99) div 100, {value_col}, NULL))"
    fraction = f"CAST(max({scaled_position} % 100) AS DOUBLE)"
    return f"(({lower} * (100 - {fraction}) + {upper} * {fraction}) / 100)"


def rank_durations(builds: DataFrame, keys: list[str], **counts: str) -> DataFrame:
    """Build a ranked histogram of `duration_sec` per group, with `builds` and any additional counts per value."""
    histogram = summarize(builds, [*keys, "duration_sec"], builds="count(*)", **counts)
    return rank_histogram(histogram, keys, "duration_sec", "builds")


def compute_duration_percentiles(
    builds: DataFrame, keys: list[str], **percentiles: int
) -> DataFrame:
    """Compute the named percentiles of `duration_sec` per group, e.g. `p90_sec=90`."""
    aggregates = {
        name: percentile("duration_sec", percent)
        for name, percent in percentiles.items()
    }
    return summarize(rank_durations(builds, keys), keys, **aggregates)
