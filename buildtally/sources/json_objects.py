"""Strict parsing of strings that must contain exactly one JSON object."""

import uuid

from pyspark.sql import DataFrame

from buildtally.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# The key is random so that input data cannot spoof the sentinel.
_SENTINEL_KEY = f"_closing_{uuid.uuid4().hex}"
_FIRST_ITEM = f"IF(array_size(_items) = 2 AND get(_items, 1).{_SENTINEL_KEY}, get(_items, 0), NULL)"


def parse_objects(df: DataFrame, json_col: str, fields: Schema) -> DataFrame:
    """Parse `json_col` into a `doc` struct of `fields`, or null unless it is exactly one complete JSON object.

    `from_json` ignores anything after the first object, so the input is wrapped in an array and followed
    by a sentinel. The sentinel is the second element only if the input is complete and has no trailing
    content. Fields and array elements of the wrong type become null, as do missing fields.
    """
    wrapped_json = f"""concat('[', {json_col}, ',{{"{_SENTINEL_KEY}":true}}]')"""
    schema = f"array<struct<{to_ddl(fields)}, {_SENTINEL_KEY} boolean>>"
    # `explode` blocks predicate pushdown, which would repeat the parse for each downstream filter.
    parsed_df = df.selectExpr(
        "*",
        f"explode(array(from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS}))) AS _items",
    )
    if array_fields := [
        name for name, dtype in fields.items() if dtype.startswith("array")
    ]:
        # `from_json` nulls a whole array if one element has the wrong type. Use a slower parser for those few rows.
        null_array_checks = (
            rf"""({_FIRST_ITEM}.{name} IS NULL AND {json_col} RLIKE r'"{name}"\s*:\s*\[')"""
            for name in array_fields
        )
        fallback_expr = f"IF({' OR '.join(null_array_checks)}, try_cast(try_parse_json({wrapped_json}) AS {schema}), _items)"
        parsed_df = parsed_df.selectExpr(
            "* EXCEPT (_items)", f"explode(array({fallback_expr})) AS _items"
        )
    return parsed_df.selectExpr("* EXCEPT (_items)", f"{_FIRST_ITEM} AS doc")
