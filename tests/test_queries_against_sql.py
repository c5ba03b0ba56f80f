"""Tests that every query with reference SQL returns exactly the same rows as that SQL."""

import pytest

from tallyworks.registry import expected_sql, find_queries
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in find_queries().items() if expected_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, any_dir, name):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, any_dir), any_dir, expected_sql(query))
