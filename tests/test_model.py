"""Tests for the star schema, using the small dataset and hand-computed expected results."""

from collections import ChainMap, Counter
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from starmart.model.customers import unify_customers
from starmart.model.star import StarSchema
from starmart.model.tables import TABLES
from starmart.model.view import (
    STAR_JOIN_COLUMNS,
    VIEW_COLUMNS,
    build_order_view,
    order_view,
)
from starmart.sources.schemas import DB_ORDERS, XL_CUSTOMERS
from tests.support.frames import collect_multiset, make_df, rows_of
from tests.support.sources import make_sheet_rows


@pytest.fixture
def star(spark, small):
    return StarSchema(spark, small)


def build_model_with_orders(spark, sources, rows, **bounds):
    orders = {
        "db_orders": make_df(spark, DB_ORDERS, rows),
        "xl_orders": sources["xl_orders"].limit(0),
    }
    return StarSchema(spark, ChainMap(orders, sources), **bounds)


def test_surrogate_keys_are_assigned_to_database_customers_first(star):
    assert rows_of(star.dim_customer) == [
        (1, "AAA", "Alpha", "de Luz", "Ana", "Lyon", None, "France"),
        (2, "BBB", "Beta", "Solo", None, None, "WA", "USA"),
        (3, "CCC", None, None, None, "Oslo", None, None),
        (4, "EX_1", "Alpha", "Kim", "Lee", "Reno", None, "USA"),
    ]


def test_database_takes_precedence_on_employee_id_conflict(star):
    assert rows_of(star.dim_employee, "employee_key", "employee_code", "last_name") == [
        (1, "EMP_1", "One"),
        (2, "EMP_2", "Two"),
        (3, "EMP_3", "Three"),
    ]


def test_dim_date_range_includes_dropped_order_rows(star):
    days = rows_of(star.dim_date, "date_value")
    assert (len(days), days[0], days[-1]) == (
        61,
        (date(2024, 1, 1),),
        (date(2024, 3, 1),),
    )


def test_dim_date_range_ignores_time_of_day(spark, small):
    star = build_model_with_orders(
        spark, small, [(1, None, None, "2024-01-01 18:00", "2024-01-03 06:00")]
    )
    assert rows_of(star.dim_date, "date_key") == [(20240101,), (20240102,), (20240103,)]


def test_dim_date_is_empty_when_bounds_are_reversed(spark, small):
    assert StarSchema(spark, small, first_day=date(2024, 3, 2)).dim_date.isEmpty()


def test_dim_date_raises_without_order_dates_even_with_explicit_bounds(spark, small):
    star = build_model_with_orders(
        spark, small, [(1,)], first_day=date(2024, 1, 1), last_day=date(2024, 2, 1)
    )
    with pytest.raises(SparkRuntimeException, match="no valid date"):
        star.dim_date.count()


def test_staged_fact_has_one_row_per_order_and_territory(star):
    staged = collect_multiset(
        star.fact_orders_staged, "order_id", "source_territory_id", "source_region_id"
    )
    north = [(order_id, 1581, 7) for order_id in (10, 12)]
    south = [(order_id, 2116, 9) for order_id in (10, 11, 12, 20)]
    assert staged == Counter([*north, *south, (13, None, None), (21, None, None)])


def test_fact_table_has_one_row_per_order_with_surrogate_keys(star):
    assert sorted(rows_of(star.fact_orders)) == [
        (1, 10, 1, 1, 1, 0, 1, 1, 20240106),
        (2, 11, 2, 2, 0, 1, 2, 2, 20240108),
        (3, 12, None, 1, 1, 0, 1, 1, 20240204),
        (4, 13, 3, None, 0, 1, None, None, None),
        (5, 20, 4, 2, 1, 0, 2, 2, 20240229),
        (6, 21, 4, 3, 0, 1, None, None, 20240229),
    ]
    assert sorted(rows_of(star.employee_territory_bridge)) == [(1, 1), (1, 2), (2, 2)]


def test_order_view_from_tables_matches_view_from_sources(spark, awkward_dir):
    star = StarSchema.from_folder(spark, awkward_dir)
    from_tables = order_view(star.prepare(*TABLES))
    assert from_tables.columns == list(VIEW_COLUMNS)
    assert collect_multiset(from_tables) == collect_multiset(star.order_view)


def test_build_order_view_fills_missing_columns_and_nulls(star):
    joined = star.order_view.select(*STAR_JOIN_COLUMNS).drop("year", "month_name")
    joined = joined.replace({0: None, 1: 5}, subset=["orders_delivered"])
    view = build_order_view(joined).filter("order_id IN (10, 13)").orderBy("order_id")
    actual = rows_of(
        view, "year", "month_name", "employee", "orders_delivered", "delivered_flag"
    )
    assert actual == [(2024, "Jan", "Ada One", 5, 1), (None, "Unknown", None, 0, 0)]


def test_optional_source_columns_may_be_absent(spark, small):
    minimal_sources = {
        "db_orders": small["db_orders"].select("order_id", "order_date"),
        "xl_orders": small["xl_orders"].select("order_id", "file_name", "row_no"),
        "db_customers": small["db_customers"].select("customer_id"),
        "xl_employees": small["xl_employees"].drop("id", "title"),
    }
    star = StarSchema(spark, ChainMap(minimal_sources, small))
    assert collect_multiset(star.fact_orders, "customer_key", "orders_delivered") == {
        (None, 0): 6
    }
    assert star.dim_employee.count() == 2


def test_customers_without_id_column_get_positional_codes(spark):
    db_customers = make_df(spark, {"company_name": "string"}, [("Beta",), ("Alpha",)])
    rows = make_sheet_rows("xl_customers", "b", (None, "Last"))
    rows += make_sheet_rows("xl_customers", "a", (None, "Two")) * 2
    customers = unify_customers(
        db_customers, make_df(spark, XL_CUSTOMERS, rows).drop("id")
    )
    assert dict(rows_of(customers, "customer_code", "company")) == {
        "SQL_0": "Alpha",
        "SQL_1": "Beta",
        "EX_0": "Two",
        "EX_1": "Two",
        "EX_2": "Last",
    }
