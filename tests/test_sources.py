"""Tests for reading and decoding raw text. Malformed response bodies and lines are synthetic."""

from buildtally.operators.history import latest_records
from buildtally.plans.collection_steps import history_scan
from buildtally.plans.histories import history_files_export
from buildtally.schemas import BUILD_RECORD
from buildtally.sources import hidden_files
from buildtally.sources.answers import (
    decode_details,
    decode_listings,
    summarize_details,
)
from buildtally.sources.history_lines import decode_lines, get_valid_records
from buildtally.sources.tables import read_earlier_history, read_history_lines
from tests.odd_tables import BAD_FIELDS, TEXT_CORRUPTIONS
from tests.support import (
    fetch,
    make_input_df,
    make_history_df,
    line,
    to_history_line,
    listing,
    record,
    response,
    rows,
    settings,
    write_tables,
)


def test_valid_line_requires_exactly_one_object_matching_schema(spark):
    valid_line = to_history_line(record(1))
    valid_lines = [
        valid_line,
        f" {valid_line}\t",
        to_history_line(record(1), extra={"number": "x"}, queue=None),
    ]
    invalid_lines = [corrupt(valid_line) for corrupt in TEXT_CORRUPTIONS] + [
        to_history_line(record(1), **fields) for fields in BAD_FIELDS
    ]
    decoded_df = decode_lines(
        make_input_df(spark, "history_lines", map(line, valid_lines + invalid_lines))
    )
    assert rows(decoded_df, "valid", "line") == [
        (False, text) for text in sorted(invalid_lines)
    ] + [(True, None)] * len(valid_lines)


def test_malformed_response_yields_no_partial_fields(spark):
    truncated_body = '{"result":"SUCCESS","duration":5,"actions":[{'
    responses = [
        response(fetch(1), body=truncated_body),
        response(fetch(2), http_status=404, body="{}"),
    ]
    decoded_df = decode_details(make_input_df(spark, "detail_responses", responses))
    assert rows(decoded_df, "number", "status", "result", "duration_ms", "body") == [
        (1, "malformed", None, None, truncated_body),
        (2, "http_error", None, None, "{}"),
    ]


def test_actions_are_counted_only_for_ok_responses(spark):
    bodies = [
        "{",
        "{}",
        '{"actions":[null,{},{"parameters":[{},null]},{"parameters":[{}]}]}',
    ]
    responses_df = make_input_df(
        spark,
        "detail_responses",
        [response(fetch(n), body=body) for n, body in enumerate(bodies)],
    )
    summary = rows(
        summarize_details(decode_details(responses_df)),
        "number",
        "action_count",
        "parameter_count",
    )
    assert summary == [(0, None, None), (1, 0, 0), (2, 4, 3)]


def test_parameter_values_are_decoded_as_strings(spark):
    body = '{"duration":"soon","actions":[{"parameters":[{"value":12},{"value":true},{"value":"\\u0153"},{}]}]}'
    (row,) = decode_details(
        make_input_df(spark, "detail_responses", [response(fetch(1), body=body)])
    ).collect()
    assert (row.status, row.duration_ms) == ("ok", None)
    assert [entry.value for entry in row.actions[0].parameters] == [
        "12",
        "true",
        "œ",
        None,
    ]


def test_distinguishes_empty_array_from_missing_array(spark):
    listings = [listing([], None, job="a"), listing(None, [3, None, 3, 1], job="b")]
    decoded_df = decode_listings(make_input_df(spark, "job_listings", listings))
    assert rows(decoded_df, "job", "latest_numbers", "all_numbers") == [
        ("a", [], None),
        ("b", None, [3, 1]),
    ]


def test_deduplication_keeps_last_line_across_file_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hidden_files, "SPLIT_BYTES", 20_000)
    jobs = [
        "plain",
        "a b+c%20",
        "x,os=1 ",
        "nested.json",
        "_seed",
        ".net-build",
        "_a=b",
        "a:b",
    ]
    for job in jobs:
        lines = [
            to_history_line(record(position % 7, seconds=position))
            for position in range(210)
        ]
        (tmp_path / f"{job}.json").write_text("\n".join(lines) + "\n")
    (tmp_path / "plain.html").write_text("not a history")

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        decoded_df = decode_lines(read_history_lines(spark, str(tmp_path)))
        assert decoded_df.selectExpr("spark_partition_id()").distinct().count() > len(
            jobs
        )
        assert decoded_df.filter("NOT valid").isEmpty()
        latest = rows(
            latest_records(get_valid_records(decoded_df)),
            "job",
            "number",
            "duration_sec",
        )
    assert latest == [
        (job, number, 203 + number) for job in sorted(jobs) for number in range(7)
    ]


def test_hidden_file_is_read_in_place_like_regular_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hidden_files, "SPLIT_BYTES", 7)
    input_dir = tmp_path / "a b+c"
    input_dir.mkdir()
    for name in ("plain.json", "_a:b.json", "_other.txt"):
        (input_dir / name).write_bytes(
            "\ufeffone\n\ntwo\r\nthrée\rover two splits\n".encode() + b"\xff"
        )
    (input_dir / ".empty.json").touch()
    lines_df = read_history_lines(spark, str(input_dir))
    actual = rows(lines_df.selectExpr("file_name", "line_id", "binary(line)"))
    expected = [b"one", b"", b"two", "thrée".encode(), b"over two splits", b"\xff"]
    assert [row[::2] for row in actual] == [
        (name, text) for name in ("_a:b.json", "plain.json") for text in expected
    ]
    assert [path.rpartition("/")[2] for path in lines_df.inputFiles()] == ["plain.json"]


def test_missing_history_returns_empty_dataframe(spark, tmp_path):
    assert read_earlier_history(spark, str(tmp_path)).isEmpty()
    assert read_history_lines(spark, str(tmp_path)).isEmpty()
    assert read_history_lines(spark, str(tmp_path / "nowhere")).isEmpty()


def test_export_round_trips_edge_case_job_names(spark, tmp_path):
    jobs = [
        "",
        "_seed",
        "a:b/*%2A",
        "lines/batch=7",
        "я" * 50,
        "я" * 39 + "007",
        "😀" * 70,
    ]
    records = [
        record(number, job=job, project=job) for job in jobs for number in (1, 2)
    ]
    history_files_export(
        spark, write_tables(tmp_path / "in", build_history=records), f"{tmp_path}/out"
    )
    reloaded_df = history_scan(spark, f"{tmp_path}/out")
    assert rows(reloaded_df, *BUILD_RECORD) == rows(
        make_history_df(spark, records), *BUILD_RECORD
    )


def test_non_object_array_entry_does_not_affect_other_entries(spark):
    bodies = ['{"builds":[{"number":1},7,{"number":3}]}']
    bodies.append('{"builds" : ["x",[{}],{"number":2}],"allBuilds":[{"number":4}]}')
    listings_df = decode_listings(
        make_input_df(spark, "job_listings", [listing(body=body) for body in bodies])
    )
    assert rows(listings_df, "latest_numbers", "all_numbers") == [
        ([1, 3], None),
        ([2], [4]),
    ]

    body = '{"actions":["cause",{"parameters":[5,{"name":"N","value":"v"}]},{}],"result":"SUCCESS","duration":5}'
    summary_df = summarize_details(
        decode_details(
            make_input_df(spark, "detail_responses", [response(fetch(1), body=body)])
        )
    )
    assert rows(
        summary_df, "result", "duration_ms", "action_count", "parameter_count"
    ) == [("SUCCESS", 5, 3, 2)]


def test_preserves_decimal_notation_and_rejects_sentinel_injection(spark):
    decimal_body = '{"actions":[{"parameters":[{"value":12345678.5},{"value" : -0.00001},{"value":"\\"value\\":1.5"}]}]}'
    bodies = [
        decimal_body,
        '{"result":"SUCCESS"},{"_closing_item":true}] junk',
        '{"value":1.}',
        '{"value":01.5}',
    ]
    decoded_df = decode_details(
        make_input_df(
            spark,
            "detail_responses",
            [response(fetch(1), body=body) for body in bodies],
        )
    )
    values = rows(decoded_df.selectExpr("status", "actions[0].parameters.value"))
    assert values == [
        *[("malformed", None)] * 3,
        ("ok", ["12345678.5", "-0.00001", '"value":1.5']),
    ]
