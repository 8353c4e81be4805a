"""A range-encoded index of each job's stored build numbers.

Build numbers are mostly consecutive, so thousands of them compress to a few ranges. The index has one row per job
and block of numbers, which bounds row and task size regardless of job size. A lookup is an equi-join followed by a
binary search, and gaps between ranges represent builds that are not stored yet.
"""

from pyspark.sql import DataFrame

from buildtally.operators.frames import with_columns, summarize

BLOCK_BITS = 12
NUMBER_RANGES = {
    "job": "string",
    "block": "bigint",
    "ranges": "array<struct<low: bigint, high: bigint>>",
}
NUMBER_COUNT_EXPR = (
    "aggregate(ranges, 0L, (so_far, r) -> so_far + (r.high - r.low) + 1)"
)

_BLOCK_EXPR = f"shiftright(number, {BLOCK_BITS})"


def build_range_index(
    builds: DataFrame, previous_index: DataFrame | None = None
) -> DataFrame:
    """Index `builds`, which may contain duplicates, merging in `previous_index`. Unaffected blocks are copied as is."""
    entries = builds.selectExpr(
        "job",
        f"{_BLOCK_EXPR} AS block",
        "number",
        f"CAST(NULL AS {NUMBER_RANGES['ranges']}) AS kept",
    )
    if previous_index is not None:
        entries = entries.union(
            previous_index.selectExpr("job", "block", "NULL", "ranges")
        )
    blocks = summarize(
        entries, ["job", "block"], added="collect_set(number)", kept="first(kept, true)"
    )
    existing_numbers = (
        "coalesce(flatten(transform(kept, r -> sequence(r.low, r.high))), array())"
    )
    merged = with_columns(
        blocks,
        numbers=f"IF(array_size(added) > 0, sort_array(array_union(added, {existing_numbers})), NULL)",
    )
    lower_bounds, upper_bounds = (
        f"array_except(numbers, transform(numbers, n -> try_add(n, {step})))"
        for step in (1, -1)
    )
    ranges = f"zip_with({lower_bounds}, {upper_bounds}, (low, high) -> named_struct('low', low, 'high', high))"
    return merged.selectExpr("job", "block", f"coalesce({ranges}, kept) AS ranges")


def mark_stored(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add a `stored` flag indicating whether each row's build is in the index."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(BLOCK_BITS - 1)))
    binary_search = f"""aggregate(
        array({steps}), 0, (place, step) -> IF(get(_ranges, place + step).low <= number, place + step, place),
        place -> get(_ranges, place).low <= number AND number <= get(_ranges, place).high)"""
    blocks = index.selectExpr("job", "block AS _block", "ranges AS _ranges")
    joined = df.selectExpr("*", f"{_BLOCK_EXPR} AS _block").join(
        blocks, ["job", "_block"], "left"
    )
    return joined.selectExpr(*df.columns, f"coalesce({binary_search}, false) AS stored")


def filter_unstored(df: DataFrame, index: DataFrame) -> DataFrame:
    """Keep rows whose build is not in the index."""
    return mark_stored(df, index).filter("NOT stored").drop("stored")
