"""Tests for every named query on realistic, edge-case and empty exports."""

import pytest

from salesfloor.plans.catalogue import discover_queries
from salesfloor.plans.statements import build_statement, list_statement_names
from tests.ahead import prefetch_results
from tests.comparing import assert_rows_equal, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_statement_names())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - list_statement_names())

EMPTY_INPUT_ROW_COUNTS = {
    "additive_goal_backtest": 1,
    "selling_days_approx": 1,
    "tweedie_regression_terms": 11,
}


@pytest.fixture(scope="module")
def results(request, spark):
    yield from prefetch_results(
        request, lambda name, folder: QUERIES[name](spark, folder).toArrow()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_sql(build_statement(name), request.getfixturevalue(f"{data}_folder"))
    assert_rows_equal(results[name, data].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty"])
def test_query_handles_empty_input(results, name, data):
    assert results[name, data].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
