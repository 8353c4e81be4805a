"""Compare distributed algorithms with brute-force references, using tiny blocks and tasks to exercise their boundaries."""

from datetime import timedelta
from fractions import Fraction
from random import Random
from statistics import mean

import pyarrow as pa
import pytest

from buildtally.operators import changes
from buildtally.operators.components import connected_components
from buildtally.operators.joins import SIEVE_WORDS, bitmap_filter
from buildtally.operators.ordered import running_max, running_sums
from buildtally.plans.catalog import QUERIES
from buildtally.plans.reliability import duration_change_points
from tests.support import (
    assert_same_rows,
    to_datetime,
    connect_duckdb,
    make_history_df,
    record,
    rows,
    read_stored_builds,
    write_tables,
)


def table(spark, columns, data):
    return spark.createDataFrame(pa.table(list(map(list, zip(*data))), columns))


def reference_connected_components(edges):
    components = []
    for edge in map(set, edges):
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    return {frozenset(nodes) for nodes in components if len(nodes) > 1}


@pytest.mark.parametrize(
    ("name", "edges_per_task"), [(int, 40), (str, 100), (int, 10_000)]
)
def test_connected_components_of_chain_star_and_random_graphs(
    spark, name, edges_per_task
):
    rng = Random(1)
    chain_edges = [(n, n + 1) for n in range(200)]
    star_edges = [(999, n) for n in range(900, 990)]
    random_edges = [
        (rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)
    ]
    edges = [
        (name(a), name(b))
        for a, b in chain_edges + star_edges + random_edges + [(2000, 2000), (1, 0)]
    ]

    nodes_by_component = {}
    for node, component in rows(
        connected_components(table(spark, ["a", "b"], edges), edges_per_task)
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)
    assert all(
        members.count(component) == 1
        for component, members in nodes_by_component.items()
    )


def test_running_aggregates_carry_across_blocks(spark):
    rng = Random(2)
    points = [
        (key, pos, rng.choice([None, None, rng.randrange(99)]))
        for key in "ab"
        for pos in range(-40, 90, 3)
    ]
    df = table(spark, ["key", "at", "value"], points)

    def get_values_up_to(key, max_pos):
        return [
            value
            for k, pos, value in points
            if k == key and pos <= max_pos and value is not None
        ]

    expected = [
        (key, pos, value, max(get_values_up_to(key, pos - 1), default=None))
        for key, pos, value in points
    ]
    assert (
        rows(running_max(df, ["key"], "at", "value", "best", block_size=7)) == expected
    )

    sums_df = running_sums(
        df.fillna(0), ["key"], "at", ["value"], block_size=7, wanted="at > 20"
    )
    expected = [
        (key, pos, sum(get_values_up_to(key, pos)), sum(get_values_up_to(key, 99)))
        for key, pos, _ in points
        if pos > 20
    ]
    assert rows(sums_df, "key", "at", "value_so_far", "value_in_all") == expected


@pytest.mark.parametrize(
    ("words", "most_kept"), [(SIEVE_WORDS, 100), (8, 300), (1, 1000)]
)
def test_bitmap_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_kept
):
    large_df = spark.range(3000).selectExpr("id % 1000 AS key")
    keys_df = spark.range(0, 1000, 10).selectExpr("int(id) AS key")
    counts_by_key = dict(
        rows(bitmap_filter(large_df, keys_df, ["key"], words).groupBy("key").count())
    )
    assert (
        set(range(0, 1000, 10)) <= set(counts_by_key)
        and len(counts_by_key) <= most_kept
    )
    assert set(counts_by_key.values()) == {3}


def test_changes_that_fail_every_job_generate_no_candidate_pairs(spark, monkeypatch):
    failures = {
        f"job{n}": ["everything", "everything again", f"own {n}"] for n in range(600)
    }
    failures["job1"].append("own 2")
    builds = [
        record(n, "FAILURE", job=job, change_id=c)
        for job in failures
        for n, c in enumerate(failures[job])
    ]
    candidate_dfs = []
    generate_pairs = changes._candidate_pairs
    monkeypatch.setattr(
        changes,
        "_candidate_pairs",
        lambda df: candidate_dfs.append(generate_pairs(df)) or candidate_dfs[0],
    )

    assert rows(changes.job_cofailures(make_history_df(spark, builds))) == [
        ("job1", "job2", 3, 3, 3, 3, 1.0)
    ]
    assert candidate_dfs[0].count() == 1


def test_finds_all_pairs_when_change_spans_multiple_tiles(spark):
    builds = [
        record(n, "FAILURE", job=f"job{job}", change_id=str(n))
        for job in range(300)
        for n in range(3)
    ]
    assert (
        changes.job_cofailures(make_history_df(spark, builds)).count() == 300 * 299 // 2
    )


@pytest.mark.parametrize(
    ("name", "options", "default_sql", "changed_sql"),
    [
        ("rolling_job_stats", {"days": 1}, "day - 6", "day"),
        ("rolling_job_stats", {"days": 17}, "day - 6", "day - 16"),
        ("change_rounds", {"pause_sec": 1799}, "600 SECOND", "1799 SECOND"),
        ("failure_incidents", {"within_sec": 1}, "<= 1800", "<= 1"),
        ("job_cofailures", {"min_shared": 1}, ">= 3", ">= 1"),
        ("job_cofailures", {"min_shared": 8}, ">= 3", ">= 8"),
    ],
)
def test_queries_match_reference_sql_with_non_default_options(
    spark, odd_dir, name, options, default_sql, changed_sql
):
    query = QUERIES[name]
    assert query.sql.count(default_sql) == 1
    expected = (
        connect_duckdb(odd_dir)
        .execute(query.sql.replace(default_sql, changed_sql))
        .fetchall()
    )
    assert expected
    assert_same_rows(rows(query.run(spark, odd_dir, **options)), expected)


def reference_segments(series):
    def squared_error(values):
        return sum((value - mean(values)) ** 2 for value in values)

    values = [value for _, value in series]
    splits = range(5, len(values) - 4)
    if splits:
        split = min(
            splits,
            key=lambda split: squared_error(values[:split])
            + squared_error(values[split:]),
        )
        low_mean, high_mean = sorted([mean(values[:split]), mean(values[split:])])
        if high_mean > Fraction(5, 4) * low_mean:
            return reference_segments(series[:split]) + reference_segments(
                series[split:]
            )
    return [(series[0][0], series[-1][0], len(series), float(mean(values)))]


def test_change_points_match_reference_binary_segmentation(spark, tmp_path):
    rng = Random(3)
    daily_durations = {
        "tie": [[100]] * 5 + [[900]] * 3 + [[100]] * 5,
        "exactly a quarter slower": [[400]] * 6 + [[500]] * 6,
        "too short": [[1]] * 4 + [[1000]] * 5,
        "from zero": [[0]] * 5 + [[0, 1]] * 5,
        "below zero": [[-8]] * 11,
        "": [[7]],
    }
    for job in range(12):
        levels = [
            level
            for _ in range(4)
            for level in [rng.randrange(100, 300)] * rng.randrange(2, 9)
        ]
        daily_durations[f"random {job}"] = [
            [level + rng.randrange(30) for _ in range(rng.randrange(4))]
            for level in levels
        ]
    records = [
        record(
            day * 10 + n,
            start=to_datetime("2025-09-01") + timedelta(day),
            seconds=seconds,
            job=job,
        )
        for job, series in daily_durations.items()
        for day, durations in enumerate(series)
        for n, seconds in enumerate(durations)
    ]
    data_dir = write_tables(
        tmp_path,
        build_history=[*records, record(999, "FAILURE", seconds=10**6, job="tie")],
    )

    successes_pdf = read_stored_builds(data_dir).query("result == 'SUCCESS'")
    medians = (
        successes_pdf.groupby(["job", successes_pdf.start_time.dt.date])
        .duration_sec.median()
        .map(Fraction)
    )
    expected = [
        (job, *segment)
        for job in daily_durations
        for segment in reference_segments(list(medians[job].items()))
    ]
    assert len(expected) > len(daily_durations) + 5
    assert_same_rows(rows(duration_change_points(spark, data_dir)), expected)
