"""Tests that every query with a SQL equivalent returns the same columns and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, get_queries_with_sql

QUERIES_WITH_SQL = get_queries_with_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, spread_out, medium_tables, odd_tables, empty_tables):
    """Yield futures for the selected comparisons, run concurrently because each uses only one or two cores."""
    inputs = {
        "sample": (spark, medium_tables),
        "odd": (spread_out, odd_tables),
        "empty": (spark, empty_tables),
    }

    def compare(query, tables):
        session, data_dir = inputs[tables]
        assert_matches_sql(query(session, data_dir), QUERIES_WITH_SQL[query], data_dir)

    pool = ThreadPoolExecutor(4)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        (case["query"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
