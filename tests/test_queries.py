"""Tests for each query against its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from buildtally.plans.catalog import QUERIES
from tests.support import assert_same_rows, connect_duckdb, rows, write_tables


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "odd": odd_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, run concurrently because one small query leaves most cores idle."""

    def run_query(name, tables):
        result_df = QUERIES[name].run(spark, folders[tables])
        return result_df.columns, rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = connect_duckdb(folders[tables]).execute(QUERIES[name].sql)
    columns, actual = results.pop((name, tables)).result()
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(actual, expected.fetchall())
    assert actual or tables == "empty"


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
def test_query_without_reference_sql_returns_only_finite_values(results, name, tables):
    _, actual = results.pop((name, tables)).result()
    assert all(
        abs(value) < float("inf")
        for row in actual
        for value in row
        if isinstance(value, float)
    )
