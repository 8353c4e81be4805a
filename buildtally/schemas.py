"""Explicit schemas, as mappings from column name to Spark SQL type. Schema inference is never used."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers and `STRUCT<...>`."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> Schema:
    """Return a schema with only the named columns, in the order given."""
    return {name: schema[name] for name in names}


ACTIONS = "array<struct<parameters: array<struct<name: string, value: string>>>>"

BUILD_KEY = {"job": "string", "number": "bigint"}

BUILD_RECORD = {
    **BUILD_KEY,
    "project": "string",
    "branch": "string",
    "change_id": "string",
    "change_url": "string",
    "result": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "duration_sec": "bigint",
    "agent": "string",
    "queue": "string",
}

# In the last three names, "min" stands for minutes.
METRICS = {
    "success": "bigint",
    "failure": "bigint",
    "aborted": "bigint",
    "total": "bigint",
    "success_pct": "double",
    "failure_pct": "double",
    "duration_sec_min": "bigint",
    "duration_sec_max": "bigint",
    "duration_sec_avg": "double",
    "success_duration_min_avg": "double",
    "success_duration_min_90th": "double",
    "success_duration_min_50th": "double",
}

JOB_STATS = {"job": "string", "bucket": "timestamp_ntz", **METRICS}
AGENT_STATS = {"job": "string", "agent": "string", "bucket": "timestamp_ntz", **METRICS}

REPORT_TABLES = {
    "header": {
        "job": "string",
        "range_hours": "int",
        "width": "string",
        "title": "string",
        "range_start": "string",
        "range_end": "string",
        "generated_at": "timestamp_ntz",
    },
    "summary": select_fields(
        JOB_STATS, "job", "bucket", "success", "failure", "success_pct", "failure_pct"
    ),
    "job_stats": JOB_STATS,
    "agent_stats": AGENT_STATS,
    "status": select_fields(
        JOB_STATS, "job", "bucket", "success_pct", "failure_pct", "total"
    ),
    "durations": {
        **select_fields(JOB_STATS, "job", "bucket"),
        "p50": "double",
        "p90": "double",
    },
    "agent_failures": {
        **select_fields(AGENT_STATS, "job", "agent", "bucket", "failure_pct"),
        "label": "string",
    },
    "agent_durations": {
        **select_fields(AGENT_STATS, "job", "agent", "bucket"),
        "p90": "double",
    },
}

_HTTP_RESPONSE = {"fetched_at": "timestamp_ntz", "http_status": "int", "body": "string"}

INPUT_TABLES = {
    "build_history": {"line_id": "bigint", **BUILD_RECORD},
    "history_lines": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "build_details": {
        "fetch_id": "bigint",
        **BUILD_KEY,
        "fetched_at": "timestamp_ntz",
        "result": "string",
        "duration_ms": "bigint",
        "timestamp_ms": "bigint",
        "built_on": "string",
        "actions": ACTIONS,
    },
    "detail_responses": {"response_id": "bigint", **BUILD_KEY, **_HTTP_RESPONSE},
    "job_listings": {"listing_id": "bigint", "job": "string", **_HTTP_RESPONSE},
    "job_settings": {"job": "string", "server_url": "string", "range_hours": "int"},
    "report_requests": {
        "request_id": "bigint",
        "job": "string",
        "requested_at": "timestamp_ntz",
        "range_hours": "int",
    },
}
