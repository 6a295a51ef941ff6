"""Tests that every query with an exact result matches its reference SQL statement."""

import pytest

from skyledger import catalog, settings
from tests.compare import assert_same_table, run_sql, get_sql_statements

QUERIES = catalog.queries()
STATEMENTS = get_sql_statements()


def assert_matches_sql(spark, query_name, data_dir):
    expected = run_sql(STATEMENTS[query_name], data_dir)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[query_name](spark, data_dir), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_dir, as_if_huge, name
):
    with settings.overridden(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        assert_matches_sql(spark, name, awkward_dir)
