"""DataFrame helpers shared by all operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from buildtally.schemas import Schema, to_ddl

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ROWS_UNBOUNDED = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(keys: Iterable[str], order_by: str, window_frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {window_frame})"


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def summarize(df: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys`, which are names or `expression AS name`, and compute the named aggregates."""
    return df.groupBy(*map(expr, keys)).agg(*_alias_exprs(aggregates))


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: list[list[str]], /, **aggregates: str
) -> DataFrame:
    """Aggregate several grouping sets in one pass. `level` is the number of keys in a row's set; other keys are null.

    The first set must list all keys. The empty set produces its grand total row even if the input is empty.
    """
    keys = grouping_sets[0]
    padding = df.sparkSession.sql("SELECT true AS _padding")
    padded = df.unionByName(padding, allowMissingColumns=True)
    measures = {
        "level": f"{len(keys)} - bit_count(grouping_id())",
        "_real": "any(_padding IS NULL)",
        **aggregates,
    }
    grouped = padded.groupingSets(grouping_sets, *keys).agg(*_alias_exprs(measures))
    return grouped.filter("_real OR level = 0").selectExpr("level", *keys, *aggregates)


def sum_exprs(*columns: str) -> dict[str, str]:
    """Map each column name to an expression that sums its partial counts."""
    return {name: f"sum({name})" for name in columns}


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns.

    Spark infers this filter for join inputs. Applying it explicitly before a DataFrame is used twice keeps
    both subplans identical, so Spark scans and shuffles the data only once.
    """
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def top_n_per_group(
    df: DataFrame, keys: Iterable[str], order_by: str, n: int = 1
) -> DataFrame:
    """Return the first `n` rows per group. Spark also applies the limit before the shuffle, so large groups are safe."""
    ranked = df.selectExpr("*", f"row_number() {over(keys, order_by)} AS _place")
    return ranked.filter(f"_place <= {n:d}").drop("_place")


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{to_ddl(schema)}>>)) LIMIT 0"
    )


def _alias_exprs(expressions: dict[str, str]) -> list[Column]:
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]
