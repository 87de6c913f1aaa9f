"""Tests that compare each query with its reference SQL.

On tables this small, single-threaded query planning dominates the runtime, so the queries run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marginloom.catalog import queries, sql_sources
from marginloom.session import scoped_settings
from tests.comparing import assert_matches_reference_sql, connect_duckdb
from tests.conftest import LARGE_DATA_SETTINGS

QUERIES_WITH_SQL = [name for name in queries() if name in sql_sources()]


def run_selected_queries(request, spark, data_dir, settings):
    """Run the queries whose selected tests use the calling fixture and return completed futures by query name."""

    def run_query(name):
        session = spark.newSession()
        with scoped_settings(session, settings):
            return queries()[name](session, data_dir).toArrow()

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        return {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                run_query, name
            )
            for name in names
        }


@pytest.fixture(scope="module")
def on_dirty_data(request, spark, dirty_data):
    return run_selected_queries(request, spark, dirty_data, LARGE_DATA_SETTINGS)


@pytest.fixture(scope="module")
def on_small_data(request, spark, small_data):
    return run_selected_queries(request, spark, small_data, {})


@pytest.fixture(scope="module")
def on_empty_data(request, spark, empty_data):
    return run_selected_queries(request, spark, empty_data, {})


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_dirty_and_skewed_data(
    on_dirty_data, dirty_data, name
):
    assert_matches_reference_sql(
        on_dirty_data[name].result(), connect_duckdb(dirty_data), name
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(on_small_data, small_data, name):
    assert_matches_reference_sql(
        on_small_data[name].result(), connect_duckdb(small_data), name
    )


@pytest.mark.parametrize("name", queries())
def test_handles_empty_tables(on_empty_data, empty_data, name):
    result = on_empty_data[name].result()
    if name in QUERIES_WITH_SQL:
        assert_matches_reference_sql(result, connect_duckdb(empty_data), name)
    else:
        expected = [[None, None, 0, 0, 0]] if name == "approx_distinct_keys" else []
        assert [list(row.values()) for row in result.to_pylist()] == expected
