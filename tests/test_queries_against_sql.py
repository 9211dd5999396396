"""Check that each query with a SQL equivalent matches the result of that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from logweir.plans.catalog import all_queries
from logweir.plans.statements import get_query_sql
from tests.support.rows import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}


@pytest.fixture(scope="module")
def results(spark, data_dir, request) -> dict[str, Future]:
    """Run the selected queries four at a time, since one small query leaves most cores idle."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    }

    def run_query(name: str):
        return QUERIES_WITH_SQL[name](spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(selected_names)}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_sql(data_dir, results, name):
    actual = results[name].result()
    expected = run_sql(data_dir, get_query_sql(QUERIES_WITH_SQL[name]))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
