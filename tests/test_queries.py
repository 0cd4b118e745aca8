"""Tests that every query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from meterline.queries.catalog import QUERIES, get_reference_sql
from tests.builders import LARGE_INPUT_CONF
from tests.compare import assert_same_rows, run_sql

WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def _run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the queries for all selected tests using the calling fixture concurrently, as small jobs leave cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def on_the_fleet(request, spark, small_dir):
    return _run_selected_queries(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    session = spark.newSession()
    for key, value in LARGE_INPUT_CONF.items():
        session.conf.set(key, value)
    return _run_selected_queries(request, session, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return _run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql_on_fleet_data(on_the_fleet, small_dir, name):
    assert_same_rows(
        on_the_fleet[name].result(),
        run_sql(get_reference_sql(QUERIES[name]), small_dir),
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql_on_edge_cases_with_large_input_conf(
    on_odd_rows, odd_dir, name
):
    expected = run_sql(get_reference_sql(QUERIES[name]), odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(on_odd_rows[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().num_rows == 0
