"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from reelwright.plans.listing import named_queries
from reelwright.plans.statements import list_statement_names
from tests.support import assert_same_rows, computed_ahead, collect_dicts, run_named_sql

QUERIES = {
    name: query
    for name, query in named_queries().items()
    if name in list_statement_names()
}


@pytest.fixture(scope="module")
def rows_returned(spark, tables_dir):
    with computed_ahead(
        lambda name: collect_dicts(QUERIES[name](spark, tables_dir)), QUERIES
    ) as get_rows:
        yield get_rows


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(rows_returned, tables_dir, name):
    expected = run_named_sql(tables_dir, name)
    assert expected
    assert_same_rows(rows_returned(name), expected)
