"""Test helpers for building small inputs and comparing results."""

import json
import math
import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from buildtally.schemas import ACTIONS, INPUT_TABLES, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
    ACTIONS: pa.list_(
        pa.struct(
            {
                "parameters": pa.list_(
                    pa.struct({"name": pa.string(), "value": pa.string()})
                )
            }
        )
    ),
}
_arrival_ids = count(5_000_000_000)


class Stop(Exception):
    """Raised to simulate a run being killed."""


def to_datetime(time):
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def epoch_ms(time):
    return (to_datetime(time) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def record(
    number, result="SUCCESS", start="2025-10-29 10:00", seconds=600, job="job", **fields
):
    """Create a `build_history` row. `line_id` increases with each call, so call order is write order."""
    return {
        "line_id": next(_arrival_ids),
        "job": job,
        "number": number,
        "result": result,
        "start_time": to_datetime(start),
        "end_time": to_datetime(start) + timedelta(seconds=seconds),
        "duration_sec": seconds,
        "agent": "a",
        "queue": "check",
        **fields,
    }


def parameters(*pairs, **kwargs):
    """Create a build action with the given name/value parameters."""
    return {
        "parameters": [
            {"name": name, "value": value} for name, value in (*pairs, *kwargs.items())
        ]
    }


def fetch(number, result="SUCCESS", start="2025-10-29 10:00", job="job", **fields):
    """Create a `build_details` row whose defaults are valid for ingestion."""
    return {
        "fetch_id": next(_arrival_ids),
        "job": job,
        "number": number,
        "fetched_at": to_datetime(start) + timedelta(minutes=12),
        "result": result,
        "duration_ms": 600_000,
        "timestamp_ms": epoch_ms(start),
        "built_on": "a",
        "actions": [None, parameters(ZUUL_PIPELINE="check")],
        **fields,
    }


def response(detail, **fields):
    """Create the `detail_responses` row that parses to the given `build_details` row."""
    json_keys = {
        "duration_ms": "duration",
        "timestamp_ms": "timestamp",
        "built_on": "builtOn",
    }
    body = {
        json_keys.get(name, name): detail[name]
        for name in ("result", *json_keys, "actions")
    }
    return {
        "response_id": detail["fetch_id"],
        **{name: detail[name] for name in ("job", "number", "fetched_at")},
        "http_status": 200,
        "body": json.dumps(body),
        **fields,
    }


def listing(latest=None, every=None, job="job", time="2025-10-29 10:00", **fields):
    """Create a `job_listings` row."""
    arrays = {"builds": latest, "allBuilds": every}
    body = {
        name: [{"number": n} for n in numbers]
        for name, numbers in arrays.items()
        if numbers is not None
    }
    return {
        "listing_id": next(_arrival_ids),
        "job": job,
        "fetched_at": to_datetime(time),
        "http_status": 200,
        "body": json.dumps(body),
        **fields,
    }


def to_history_line(stored, **fields):
    """Serialize a build record as a JSON line for its job's history file."""
    columns = (
        "number",
        "project",
        "branch",
        "change_id",
        "change_url",
        "result",
        "duration_sec",
        "queue",
    )
    payload = {name: stored.get(name) for name in columns}
    timestamps = {name: str(stored[name]) for name in ("start_time", "end_time")}
    return json.dumps({**payload, **timestamps, "slave": stored["agent"], **fields})


def line(text, job="job"):
    """Create a `history_lines` row."""
    return {"line_id": next(_arrival_ids), "file_name": f"{job}.json", "line": text}


def make_arrow_table(name, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(spark, name, rows):
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(INPUT_TABLES[name])
    )


def make_history_df(spark, records):
    return make_input_df(spark, "build_history", records)


def write_tables(folder, **tables):
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def land(folder, name, rows):
    """Write rows to a new Parquet file in a landing directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), f"{folder}/{next(_arrival_ids)}.parquet"
    )


def read_data_files(folder):
    """Map each file under a directory to its contents, excluding batch markers and writer locks."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        path: path.read_bytes()
        for path in files
        if path.parent.name not in ("_batches", "_writers")
    }


def corrupt_files(paths):
    """Corrupt files while preserving their sizes and timestamps, so a run fails only if it reads them."""
    file_stats = [(path, path.stat()) for path in paths]
    assert file_stats
    for path, stat in file_stats:
        path.write_bytes(b"?" * stat.st_size)
        os.utime(path, ns=(stat.st_atime_ns, stat.st_mtime_ns))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def read_stored_builds(data_dir):
    """Return the latest record for each build as a pandas DataFrame."""
    history_pdf = pq.read_table(f"{data_dir}/build_history.parquet").to_pandas()
    return history_pdf.sort_values("line_id").drop_duplicates(
        ["job", "number"], keep="last"
    )


def sort_rows(tuples):
    """Sort rows with nulls last. Floats are compared last, so that rounding errors cannot reorder rows."""

    def sort_key(row):
        exact_key = [
            (True, 0) if value is None or isinstance(value, float) else (False, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, tuples), key=sort_key)


def rows(result, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting a subset of columns."""
    table = (result.select(*columns) if columns else result).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    def values_match(a, b):
        return a == b or (
            isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        )

    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if a != b and not all(map(values_match, a, b))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopping(owner, method, on_call=1, after=True):
    """Patch a method or function to raise `Stop` on call number `on_call`, by default after that call completes."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        yield
