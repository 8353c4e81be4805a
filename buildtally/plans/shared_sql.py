"""DuckDB SQL fragments, mostly CTEs, shared by the `<NAME>_SQL` statements."""

from buildtally.plans.defaults import AS_OF

NOW = f"TIMESTAMP '{AS_OF}'"

RECORD_COLUMNS = """job, number, project, branch, change_id, change_url, result, start_time, end_time,
    duration_sec, agent, queue"""

OUTCOME_COUNTS = """count(*) FILTER (result = 'SUCCESS') AS success,
    count(*) FILTER (result = 'FAILURE') AS failure,
    count(*) FILTER (result = 'ABORTED') AS aborted"""

BUILDS = """
builds AS (
    SELECT * FROM build_history QUALIFY row_number() OVER (PARTITION BY job, number ORDER BY line_id DESC) = 1
),
known AS (SELECT * FROM builds WHERE result IN ('SUCCESS', 'FAILURE', 'ABORTED')),
decided AS (SELECT * FROM builds WHERE result IN ('SUCCESS', 'FAILURE'))"""


def _json_object_sql(column: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column}::JSON END END"


def _listed_numbers_sql(array_field: str) -> str:
    numbers = f"list_filter((doc->>'$.{array_field}[*].number')::BIGINT[], lambda n: n IS NOT NULL)"
    return f"CASE WHEN json_type(doc, '{array_field}') = 'ARRAY' THEN {numbers} END"


LISTINGS = f"""
listings AS (
    SELECT listing_id, job, fetched_at, {_listed_numbers_sql("builds")} AS latest, {_listed_numbers_sql("allBuilds")} AS every
    FROM (SELECT *, {_json_object_sql("body")} AS doc FROM job_listings WHERE http_status < 400)
    WHERE doc IS NOT NULL
),
entries AS (
    SELECT listing_id, job, fetched_at, unnest(latest) AS number, false AS in_full FROM listings
    UNION SELECT listing_id, job, fetched_at, unnest(every), true FROM listings
)"""

RESPONSES = f"""
answers AS (
    SELECT response_id, job, number, fetched_at,
        CASE WHEN doc IS NOT NULL THEN 'ok' WHEN http_status < 400 THEN 'malformed' ELSE 'http_error' END AS status,
        doc->>'result' AS result, (doc->>'duration')::BIGINT AS duration_ms,
        (doc->>'timestamp')::BIGINT AS timestamp_ms, doc->>'builtOn' AS built_on,
        from_json(doc->'actions', '[{{"parameters": [{{"name": "VARCHAR", "value": "VARCHAR"}}]}}]') AS actions
    FROM (SELECT DISTINCT *, CASE WHEN http_status < 400 THEN {_json_object_sql("body")} END AS doc FROM detail_responses)
),
answered AS (SELECT response_id AS fetch_id, * FROM answers WHERE status = 'ok')"""


def _json_timestamp_sql(field: str) -> str:
    timestamp_expr = f"try_strptime(doc->>'{field}', '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S') = (doc->>'{field}') THEN {timestamp_expr} END AS {field}"


def _json_integer_sql(field: str) -> str:
    return f"CASE WHEN json_type(doc, '{field}') IN ('BIGINT', 'UBIGINT') THEN (doc->>'{field}')::BIGINT END AS {field}"


LINES = f"""
lines AS (
    SELECT line_id, file_name, regexp_replace(file_name, '[.]json$', '') AS job, {_json_integer_sql("number")},
        doc->>'project' AS project, doc->>'branch' AS branch, doc->>'change_id' AS change_id,
        doc->>'change_url' AS change_url,
        CASE WHEN json_type(doc, 'result') = 'VARCHAR' THEN doc->>'result' END AS result,
        {_json_timestamp_sql("start_time")}, {_json_timestamp_sql("end_time")}, {_json_integer_sql("duration_sec")},
        doc->>'slave' AS agent, doc->>'queue' AS queue,
        number IS NOT NULL AND duration_sec IS NOT NULL AND result IS NOT NULL
            AND start_time IS NOT NULL AND end_time IS NOT NULL AS is_valid
    FROM (SELECT *, {_json_object_sql("line")} AS doc FROM history_lines)
),
filed AS (
    SELECT * FROM lines WHERE is_valid QUALIFY row_number() OVER (PARTITION BY job, number ORDER BY line_id DESC) = 1
)"""


def fetch_ctes(
    source: str = "build_details", parameters: str = "actions[2].parameters"
) -> str:
    """Return the CTEs `fetches` (with derived record columns) and `records` (the first storable fetch per build)."""

    def parameter_sql(name: str) -> str:
        return f"list_filter({parameters}, lambda p: p.name = '{name}')[-1].value"

    return f"""
fetches AS (
    SELECT *, {parameter_sql("ZUUL_PROJECT")} AS project, {parameter_sql("ZUUL_BRANCH")} AS branch,
        {parameter_sql("ZUUL_CHANGE")} AS change_id, {parameter_sql("ZUUL_PIPELINE")} AS queue,
        'https://review.example.org/' || change_id AS change_url, built_on AS agent,
        epoch_ms(1000 * floor(timestamp_ms / 1000)::BIGINT) AS start_time,
        epoch_ms(1000 * floor((timestamp_ms + duration_ms) / 1000)::BIGINT) AS end_time,
        floor(duration_ms / 1000)::BIGINT AS duration_sec,
        result IS NOT NULL AND coalesce(duration_ms, 0) <> 0 AS finished,
        finished AND timestamp_ms IS NOT NULL AS timed,
        timed AND coalesce(queue, '') <> '' AS storable
    FROM {source}
),
records AS (
    SELECT {RECORD_COLUMNS} FROM fetches WHERE storable
    QUALIFY row_number() OVER (PARTITION BY job, number ORDER BY fetch_id) = 1
)"""


def collection_ctes(history: str = "build_history") -> str:
    """Return the CTEs `listed` (candidate builds for collection) and `collected` (new records to insert)."""
    return f"""
listed AS (
    SELECT DISTINCT job, unnest(
        CASE WHEN job IN (SELECT job FROM {history}) THEN coalesce(latest, every) ELSE coalesce(every, latest) END
    ) AS number
    FROM listings
),
collected AS (SELECT * FROM records SEMI JOIN listed USING (job, number) ANTI JOIN {history} USING (job, number))"""


COLLECTION = f"{LISTINGS}, {fetch_ctes()}, {collection_ctes()}"

# `fetches` and `records` from parsed and raw responses. `fetch_id` is [source, id], with 0 for parsed and 1 for raw.
COMBINED_DETAILS = f"""{RESPONSES},
both_forms AS (
    SELECT * REPLACE ([0, fetch_id] AS fetch_id) FROM build_details
    UNION ALL BY NAME SELECT * REPLACE ([1, fetch_id] AS fetch_id) FROM answered
),
{fetch_ctes("both_forms")}"""

EARLIER_BUILDS = f"""{BUILDS}, {LINES},
earlier AS (
    SELECT {RECORD_COLUMNS} FROM builds
    UNION ALL SELECT {RECORD_COLUMNS} FROM filed ANTI JOIN builds USING (job, number)
)"""


def _round_metric_sql(expr: str) -> str:
    return f"coalesce(round_even(({expr}) * 10, 0) / 10, 0)"


def _success_percentile_sql(quantile: float) -> str:
    """Return SQL for a percentile of successful build durations, in minutes.

    The p50 and p90 of whole seconds are multiples of 0.1, so the inner rounding only removes floating-point error.
    """
    return _round_metric_sql(
        f"round(quantile_cont(duration_sec, {quantile}::DOUBLE) FILTER (result = 'SUCCESS'), 1) / 60"
    )


METRICS = f"""{OUTCOME_COUNTS}, success + failure AS total,
    {_round_metric_sql("success / nullif(total, 0) * 100")} AS success_pct,
    {_round_metric_sql("failure / nullif(total, 0) * 100")} AS failure_pct,
    coalesce(min(duration_sec), 0) AS duration_sec_min, coalesce(max(duration_sec), 0) AS duration_sec_max,
    {_round_metric_sql("sum(duration_sec)::DOUBLE / count(duration_sec)")} AS duration_sec_avg,
    {_round_metric_sql("(sum(duration_sec) FILTER (result = 'SUCCESS'))::DOUBLE / success / 60")} AS success_duration_min_avg,
    {_success_percentile_sql(0.9)} AS success_duration_min_90th, {_success_percentile_sql(0.5)} AS success_duration_min_50th"""


def report_subquery(
    keys: str = "job", hours: int | str = 336, source: str = "known", as_of: str = NOW
) -> str:
    """Return a subquery that computes metrics per time bucket.

    Each series is gap-filled from its first build to its last, then filtered to the report range.
    """
    return f"""(
    WITH placed AS (
        SELECT *, {hours} AS span, date_trunc(CASE WHEN span <= 24 THEN 'hour' ELSE 'day' END, start_time) AS bucket
        FROM {source}
    ),
    calendar AS (
        SELECT {keys}, span, unnest(
            generate_series(min(bucket), max(bucket), to_hours(CASE WHEN span <= 24 THEN 1 ELSE 24 END))
        ) AS bucket
        FROM placed GROUP BY {keys}, span
    )
    SELECT {keys}, bucket, {METRICS}
    FROM calendar LEFT JOIN placed USING ({keys}, span, bucket)
    WHERE bucket > {as_of} - to_hours(span)
    GROUP BY {keys}, bucket
)"""
