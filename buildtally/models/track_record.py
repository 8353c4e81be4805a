"""Point-in-time features that use only data available when a build started."""

from pyspark.sql import DataFrame

from buildtally.functions.clock import bucket_index
from buildtally.operators.frames import with_columns, over, summarize
from buildtally.operators.joins import salted_join

SLOT_SEC = 600


def compute_history_features(
    builds: DataFrame, key: str, value: str, **lookbacks: int | None
) -> DataFrame:
    """For each `key` and `slot` in which a build starts, aggregate the builds that ended before that slot.

    Each lookback window (seconds, or None for unbounded) produces `<name>_builds` and `<name>_sum`, the sum of `value`.
    Builds are pre-aggregated into ten-minute slots, so even a hot key has few rows to sort.
    """
    start_slot = bucket_index("start_time", SLOT_SEC)
    end_slot = bucket_index("greatest(start_time, end_time)", SLOT_SEC)
    events = builds.selectExpr(
        key,
        f"stack(2, {start_slot}, double(NULL), {end_slot}, double({value})) AS (slot, value)",
    )
    slot_totals = summarize(
        events,
        [key, "slot"],
        starts="any(value IS NULL)",
        builds="count(value)",
        value="sum(value)",
    )
    feature_exprs = []
    for name, lookback_sec in lookbacks.items():
        lookback_slots = (
            "UNBOUNDED" if lookback_sec is None else lookback_sec // SLOT_SEC
        )
        window = over(
            [key], "slot", f"RANGE BETWEEN {lookback_slots} PRECEDING AND 1 PRECEDING"
        )
        feature_exprs += [
            f"coalesce(sum(builds) {window}, 0) AS {name}_builds",
            f"coalesce(sum(value) {window}, 0) AS {name}_sum",
        ]
    return (
        slot_totals.selectExpr(key, "slot", "starts", *feature_exprs)
        .filter("starts")
        .drop("starts")
    )


def join_history_features(
    builds: DataFrame, features: DataFrame, salts: int = 1
) -> DataFrame:
    """Join each build to the history features as of its start. Features are null when the join key is null.

    Use more `salts` for low-cardinality keys, where the feature table is small and each row matches many builds.
    """
    builds_with_slot = with_columns(builds, slot=bucket_index("start_time", SLOT_SEC))
    return salted_join(
        builds_with_slot, features, features.columns[:2], "number", "left", salts
    ).drop("slot")


def smoothed_mean(name: str, prior: str, prior_weight: float) -> str:
    """Return SQL for a lookback window's mean, smoothed towards `prior` with a pseudo-count of `prior_weight`."""
    return f"((coalesce({name}_sum, 0) + {prior_weight} * {prior}) / (coalesce({name}_builds, 0) + {prior_weight}))"
