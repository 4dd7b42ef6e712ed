"""Test each query against its reference SQL on sample, edge-case and empty data."""

import pytest

from tests.support import assert_same_rows, run_sql
from wickline.queries import get_catalog, get_reference_sql

QUERIES = get_catalog()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def assert_query_matches_sql(spark, name, data_dir):
    query = QUERIES[name]
    assert_same_rows(
        query(spark, data_dir), run_sql(data_dir, get_reference_sql(query))
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_data(spark, data_root, name):
    assert_query_matches_sql(spark, name, str(data_root / "sf0.001"))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_data_with_large_scale_plans(
    spark, awkward_dir, large_scale_plans, name
):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in WITH_SQL:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
