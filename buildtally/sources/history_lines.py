"""The JSON Lines history format: one `<job>.json` file per job, one build record per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from buildtally.errors import DamagedHistoryError
from buildtally.functions.builds import UNKNOWN_RESULT
from buildtally.functions.clock import parse_time
from buildtally.functions.literals import text
from buildtally.operators.frames import with_columns, summarize
from buildtally.schemas import BUILD_RECORD, INPUT_TABLES
from buildtally.sources.json_objects import parse_objects

# Schema of a stored line and the format of its two timestamps. The agent is stored as "slave".
LINE_FIELDS = {
    "number": "bigint",
    "project": "string",
    "branch": "string",
    "change_id": "string",
    "change_url": "string",
    "result": "string",
    "start_time": "string",
    "end_time": "string",
    "duration_sec": "bigint",
    "slave": "string",
    "queue": "string",
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_REQUIRED = ("number", "duration_sec", "result", "start_time", "end_time")


def filter_lines_by_job(lines: DataFrame, job: str | None) -> DataFrame:
    """Return the lines from one job's file, or all lines if `job` is None."""
    return lines if job is None else lines.filter(f"file_name = {text(f'{job}.json')}")


def parse_line_fields(lines: DataFrame) -> DataFrame:
    """Add each line's `job` and raw JSON fields. The fields are all null unless the line is a JSON object."""
    # A string field accepts any JSON value as text, so parse `result` as a variant to check its type.
    parsed_df = parse_objects(lines, "line", {**LINE_FIELDS, "result": "variant"})
    result_expr = "IF(schema_of_variant(doc.result) = 'STRING', string(doc.result), NULL) AS result"
    return parsed_df.selectExpr(
        "* EXCEPT (doc)",
        "IF(endswith(file_name, '.json'), left(file_name, length(file_name) - 5), file_name) AS job",
        *(result_expr if name == "result" else f"doc.{name}" for name in LINE_FIELDS),
    )


def parse_times(df: DataFrame) -> DataFrame:
    """Parse `start_time` and `end_time` as timestamps. Invalid values become null."""
    return with_columns(
        df, start_time=parse_time("start_time"), end_time=parse_time("end_time")
    )


def decode_lines(lines: DataFrame, keeping: Sequence[str] = ()) -> DataFrame:
    """Decode lines into build records with a `valid` flag. Only invalid rows retain their raw text in `line`."""
    validated_df = parse_times(parse_line_fields(lines)).selectExpr(
        "*",
        "slave AS agent",
        f"{' AND '.join(f'{name} IS NOT NULL' for name in _REQUIRED)} AS valid",
    )
    return validated_df.selectExpr(
        "line_id",
        "file_name",
        *BUILD_RECORD,
        "valid",
        "IF(valid, NULL, line) AS line",
        *keeping,
    )


def get_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the valid records with the `build_history` schema."""
    return decoded_df.filter("valid").selectExpr(*INPUT_TABLES["build_history"])


def invalid_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their job, file name and line ID."""
    return decoded_df.filter("NOT valid").selectExpr(
        "job", "file_name", "line_id", "line"
    )


def require_valid_lines(decoded_df: DataFrame) -> None:
    """Raise `DamagedHistoryError` if any line is invalid."""
    invalid_row = invalid_lines(decoded_df).first()
    if invalid_row:
        raise DamagedHistoryError(
            f"line {invalid_row.line_id} of {invalid_row.file_name!r} is not a build record"
        )


def check_files(decoded_df: DataFrame) -> DataFrame:
    """Return each file's line and build counts, its `verdict`, and the first line that would fail a strict run."""
    builds = summarize(
        decoded_df,
        ["file_name", "job", "IF(valid, number, NULL) AS build"],
        lines="count(*)",
        first_line="min(line_id)",
        last_line="max(line_id)",
        is_unknown=f"max_by(valid AND {UNKNOWN_RESULT}, line_id)",
    )
    return summarize(
        builds,
        ["file_name", "job"],
        lines="sum(lines)",
        invalid_lines="sum(IF(build IS NULL, lines, 0))",
        builds="count(build)",
        unknown_builds="count_if(is_unknown)",
        verdict="CASE WHEN any(build IS NULL) THEN 'damaged' WHEN any(is_unknown) THEN 'unknown_result' ELSE 'ok' END",
        first_bad_line_id="coalesce(min(IF(build IS NULL, first_line, NULL)), min(IF(is_unknown, last_line, NULL)))",
    )


def encode_lines(records: DataFrame) -> DataFrame:
    """Return each record's `job`, `number` and compact JSON `line`, including null fields."""
    fields = ", ".join(
        "agent AS slave" if name == "slave" else name for name in LINE_FIELDS
    )
    options = f"map('ignoreNullFields', 'false', 'timestampNTZFormat', '{TIME_FORMAT}')"
    return records.selectExpr(
        "job", "number", f"to_json(struct({fields}), {options}) AS line"
    )
