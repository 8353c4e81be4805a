"""Tests for transforming fetched build details into build records."""

from buildtally.operators.records import (
    ALL_TRIGGERS,
    GATE_PARAMETERS,
    RecordRules,
    build_records,
)
from tests.support import to_datetime, fetch, make_input_df, parameters, rows

CHECK_PIPELINE_PARAMETERS = parameters(ZUUL_PIPELINE="check")


def records(spark, fetches, rules=RecordRules()):
    return build_records(make_input_df(spark, "build_details", fetches), rules)


def test_start_end_and_duration_are_each_rounded_down(spark):
    zuul_params = parameters(
        ZUUL_PROJECT="demo/api",
        ZUUL_BRANCH="master",
        ZUUL_CHANGE="4711",
        ZUUL_PIPELINE="check",
    )
    detail = fetch(
        1, timestamp_ms=1513245600900, duration_ms=600200, actions=[{}, zuul_params]
    )
    (row,) = records(spark, [detail]).collect()
    assert row.asDict() == {
        "job": "job",
        "number": 1,
        "project": "demo/api",
        "branch": "master",
        "change_id": "4711",
        "change_url": "https://review.example.org/4711",
        "result": "SUCCESS",
        "start_time": to_datetime("2017-12-14 10:00:00"),
        "end_time": to_datetime("2017-12-14 10:10:01"),
        "duration_sec": 600,
        "agent": "a",
        "queue": "check",
    }


def test_filters_out_ineligible_fetches(spark):
    fetches = [
        fetch(1, result=None),
        fetch(2, duration_ms=0),
        fetch(3, timestamp_ms=None),
        fetch(4, timestamp_ms=2**63 - 1),
        fetch(5, actions=[None, parameters(ZUUL_PIPELINE="")]),
        fetch(6, actions=[CHECK_PIPELINE_PARAMETERS, None]),
        fetch(7, actions=[CHECK_PIPELINE_PARAMETERS]),
        fetch(
            8,
            actions=[
                None,
                parameters(("ZUUL_PIPELINE", "check"), ("ZUUL_PIPELINE", None)),
            ],
        ),
        fetch(9, duration_ms=999),
        fetch(10, result="UNSTABLE"),
    ]
    assert rows(records(spark, fetches), "number", "duration_sec") == [
        (9, 0),
        (10, 600),
    ]
    assert rows(
        records(spark, fetches, ALL_TRIGGERS).filter("number < 9"), "number", "queue"
    ) == [
        (5, ""),
        (6, "check"),
        (7, "check"),
        (8, None),
    ]


def test_deduplication_keeps_first_finished_fetch(spark):
    fetches = [fetch(1, result=None), fetch(1, "FAILURE"), fetch(1, "SUCCESS")]
    assert rows(records(spark, fetches[::-1] * 2), "result") == [("FAILURE",)]


def test_repeated_dst_hour_maps_to_same_local_time(spark):
    fetches = [
        fetch(1, timestamp_ms=1509237000000),
        fetch(2, timestamp_ms=1509240600000),
    ]
    local_time_df = records(spark, fetches, RecordRules(time_zone="Europe/Dublin"))
    assert rows(local_time_df, "start_time") == [(to_datetime("2017-10-29 01:30"),)] * 2


def test_parameter_names_and_url_prefixes_are_treated_as_literals(spark):
    name, prefix = "it's \\ ${env:HOME}", "https://example.org/#/c/?q='"
    rules = RecordRules(
        parameters={**GATE_PARAMETERS, "change_id": name}, url_prefix=prefix
    )
    fetches = [
        fetch(1, actions=[None, parameters((name, ""), ZUUL_PIPELINE="gate")]),
        fetch(2),
    ]
    assert rows(records(spark, fetches, rules), "number", "change_url") == [
        (1, prefix),
        (2, None),
    ]


def test_project_forward_fill_is_opt_in_and_scoped_to_job(spark):
    manual_build = fetch(2, actions=[None, parameters(ZUUL_PROJECT="api")])
    fetches = [fetch(1), manual_build, fetch(3), fetch(10**12), fetch(4, job="other")]
    assert set(rows(records(spark, fetches), "project")) == {(None,)}
    assert rows(
        records(spark, fetches, RecordRules(carry_project=True)), "number", "project"
    ) == [
        (1, None),
        (3, "api"),
        (4, None),
        (10**12, "api"),
    ]
