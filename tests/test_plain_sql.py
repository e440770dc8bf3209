"""Check that each query with a reference SQL statement returns the same columns, types and rows."""

from itertools import groupby

import pytest

from starmart.catalog import QUERIES
from starmart.session import map_concurrently
from tests.support.frames import assert_equals_sql
from tests.support.plain_sql import ReferenceSql
from tests.support.sources import make_extract_rows

SQL = ReferenceSql()
SQL_QUERY_NAMES = [name for name in QUERIES if name in SQL]
QUERIES_BY_MODULE = {
    module: list(names)
    for module, names in groupby(SQL_QUERY_NAMES, lambda name: QUERIES[name].__module__)
}


def assert_queries_equal_sql(spark, names, source_dir):
    """Assert that each named query matches its reference SQL.

    Queries run concurrently because a single query of this size leaves most cores idle.
    """

    def check_query(name):
        try:
            assert_equals_sql(
                QUERIES[name](spark, source_dir), SQL.statement(name), source_dir
            )
        except Exception as error:
            error.add_note(f"in the query {name}")
            raise

    map_concurrently(spark, check_query, names)


@pytest.mark.parametrize("names", QUERIES_BY_MODULE.values(), ids=QUERIES_BY_MODULE)
def test_queries_match_sql_on_generated_data(spark, data_dir, names):
    assert_queries_equal_sql(spark, names, str(data_dir / "sf0.001"))


@pytest.mark.parametrize("names", QUERIES_BY_MODULE.values(), ids=QUERIES_BY_MODULE)
def test_queries_match_sql_on_edge_cases_in_non_utc_time_zone(
    spark, settings, awkward_dir, names
):
    settings("spark.sql.session.timeZone", "Europe/Berlin")
    assert_queries_equal_sql(spark, names, awkward_dir)


def test_queries_match_sql_with_salted_joins_and_multiple_key_ranges(
    spark, no_broadcast, data_dir
):
    names = ["order_view", "order_details", "fact_orders_staged", "star_join"]
    assert_queries_equal_sql(spark, names, str(data_dir / "sf0.01"))
