"""Decode raw HTTP responses from the build server.

Every decoded response has a `status`: 'ok', 'http_error' or 'malformed'. Invalid responses retain their
`body` for inspection and have nulls in all decoded columns. `keeping` lists additional passthrough columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from buildtally.functions.builds import parameter_list
from buildtally.schemas import ACTIONS, INPUT_TABLES
from buildtally.sources.json_objects import parse_objects

# Fields to parse from the server's JSON; all others are ignored.
LISTING_FIELDS = {
    "builds": "array<struct<number: bigint>>",
    "allBuilds": "array<struct<number: bigint>>",
}
DETAIL_FIELDS = {
    "result": "string",
    "duration": "bigint",
    "timestamp": "bigint",
    "builtOn": "string",
    "actions": ACTIONS,
}

USABLE = "status = 'ok'"

_ANSWERED = "http_status < 400"
_ANSWERED_BODY = f"IF({_ANSWERED}, body, NULL)"
# Quote floating-point parameter values to preserve their original digits, which the parser would reformat.
_FRACTION = r'"value"\s*:\s*(-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][-+]?\d+)?)'
_ANSWERED_DETAIL = (
    f"""regexp_replace({_ANSWERED_BODY}, r'{_FRACTION}', '"value":"$1"')"""
)
_OUTCOME = (
    "http_status",
    f"CASE WHEN doc IS NOT NULL THEN 'ok' WHEN {_ANSWERED} THEN 'malformed' ELSE 'http_error' END AS status",
    "IF(doc IS NULL, body, NULL) AS body",
)


def decode_listings(job_listings: DataFrame, keeping: Sequence[str] = ()) -> DataFrame:
    """Decode distinct build numbers into `latest_numbers` and `all_numbers`; each is null if its array is absent."""
    return parse_objects(job_listings, _ANSWERED_BODY, LISTING_FIELDS).selectExpr(
        "listing_id",
        "job",
        "fetched_at",
        "array_except(doc.builds.number, array(NULL)) AS latest_numbers",
        "array_except(doc.allBuilds.number, array(NULL)) AS all_numbers",
        *_OUTCOME,
        *keeping,
    )


def get_valid_listings(job_listings: DataFrame) -> DataFrame:
    """Return the decoded listings with status 'ok'."""
    return (
        decode_listings(job_listings)
        .filter(USABLE)
        .drop("http_status", "status", "body")
    )


def decode_details(
    detail_responses: DataFrame, keeping: Sequence[str] = ()
) -> DataFrame:
    """Decode build detail responses into typed columns. Parameter values of any JSON type become strings."""
    return parse_objects(detail_responses, _ANSWERED_DETAIL, DETAIL_FIELDS).selectExpr(
        "response_id",
        "job",
        "number",
        "fetched_at",
        "doc.result",
        "doc.duration AS duration_ms",
        "doc.timestamp AS timestamp_ms",
        "doc.builtOn AS built_on",
        "doc.actions",
        *_OUTCOME,
        *keeping,
    )


def get_valid_details(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded responses with status 'ok', projected to the `build_details` schema."""
    fetches = decoded_df.filter(USABLE).withColumnRenamed("response_id", "fetch_id")
    return fetches.selectExpr(*INPUT_TABLES["build_details"])


def summarize_details(decoded_df: DataFrame) -> DataFrame:
    """Replace each response's actions with action and parameter counts. Counts are null for invalid responses."""
    fields = (
        "response_id",
        "job",
        "number",
        "status",
        "result",
        "duration_ms",
        "timestamp_ms",
        "built_on",
    )
    array_exprs = {"action_count": "actions", "parameter_count": parameter_list(None)}
    count_exprs = (
        f"IF({USABLE}, coalesce(array_size({expr}), 0), NULL) AS {name}"
        for name, expr in array_exprs.items()
    )
    return decoded_df.selectExpr(*fields, *count_exprs)
