"""Cumulative aggregates over groups of any size.

A plain window sorts a whole group in one task. These operators split each group into ordered blocks and
scan them in parallel, using one summary row per block to carry state forward.
Rows are ordered by the integer `order_col`, with `ties` as the tiebreaker if it can repeat within a group.
Keys must not be null.
"""

from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import floor_div
from buildtally.operators.frames import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    ROWS_UNBOUNDED,
    with_columns,
    drop_nulls,
    over,
    summarize,
    sum_exprs,
)

NUMBERS_PER_BLOCK = 4096


def running_max(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_expr: str,
    output_col: str,
    block_size: int = NUMBERS_PER_BLOCK,
    ties: str = "",
) -> DataFrame:
    """Add `output_col`, the maximum non-null `value_expr` over the group's preceding rows."""
    block_keys = [*keys, "_block"]
    bucketed = _with_block_id(df, keys, order_col, block_size)
    prefix_maxima = summarize(
        bucketed, block_keys, _last=f"max({value_expr})"
    ).selectExpr(
        *block_keys,
        f"max(_last) {over(keys, '_block', ROWS_BEFORE_CURRENT)} AS _carried",
    )
    max_expr = f"greatest(_carried, max({value_expr}) {over(block_keys, _order_by_clause(order_col, ties), ROWS_BEFORE_CURRENT)})"
    return bucketed.join(prefix_maxima, block_keys).selectExpr(
        "* EXCEPT (_block, _carried)", f"{max_expr} AS {output_col}"
    )


def running_sums(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_cols: list[str],
    block_size: int,
    wanted: str = "true",
    ties: str = "",
) -> DataFrame:
    """Add an inclusive running sum, `<column>_so_far`, and a group total, `<column>_in_all`, for each value column.

    All rows contribute, but only those matching the `wanted` predicate are returned, and only their blocks are sorted.
    """
    block_keys = [*keys, "_block"]
    bucketed = _with_block_id(df, keys, order_col, block_size)
    prefix_sums = summarize(
        bucketed, block_keys, _wanted=f"any({wanted})", **sum_exprs(*value_cols)
    ).selectExpr(
        *block_keys,
        "_wanted",
        *(
            f"sum({name}) {over(keys, '_block', ROWS_THROUGH_CURRENT)} - {name} AS {name}_so_far"
            for name in value_cols
        ),
        *(
            f"sum({name}) {over(keys, '_block', ROWS_UNBOUNDED)} AS {name}_in_all"
            for name in value_cols
        ),
    )
    block_window = over(
        block_keys, _order_by_clause(order_col, ties), ROWS_THROUGH_CURRENT
    )
    sums = {
        f"{name}_so_far": f"{name}_so_far + sum({name}) {block_window}"
        for name in value_cols
    }
    return (
        with_columns(bucketed.join(prefix_sums.filter("_wanted"), block_keys), **sums)
        .filter(wanted)
        .drop("_block", "_wanted")
    )


def _order_by_clause(order_col: str, ties: str) -> str:
    return f"{order_col}, {ties}" if ties else order_col


def _with_block_id(
    df: DataFrame, keys: list[str], order_col: str, block_size: int
) -> DataFrame:
    return drop_nulls(
        with_columns(df, _block=floor_div(order_col, block_size)), [*keys, "_block"]
    )
