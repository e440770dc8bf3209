"""Tests for physical plan properties that determine whether queries scale."""

import re

import pytest

from starmart.catalog import QUERIES
from starmart.model.view import order_view
from starmart.warehouse.load import load_warehouse
from tests.support.frames import physical_plan


@pytest.fixture
def plan_of(spark, settings, no_broadcast, data_dir):
    settings("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: physical_plan(QUERIES[name](spark, str(data_dir / "sf0.01")))


def get_file_scans(plan, table):
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


def get_scanned_columns(plan, table):
    schemas = (
        re.search("ReadSchema: struct<(.*)>", scan)[1]
        for scan in get_file_scans(plan, table)
    )
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_delivery_kpis_scan_and_parse_only_required_columns(plan_of):
    plan = plan_of("delivery_kpis")
    assert get_scanned_columns(plan, "db_orders") == {"order_id", "shipped_date"}
    assert get_scanned_columns(plan, "xl_orders") == {
        "order_id",
        "shipped_date",
        "file_name",
        "row_no",
    }
    assert plan.count("regexp_replace") == 1


def test_dim_order_shuffles_twice_and_deduplicates_before_shuffle(plan_of):
    plan = plan_of("dim_order")
    assert plan.count("Exchange") == 2
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name", ["order_view", "order_details", "delivery_cube", "run_checks"]
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(plan_of, name):
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan_of(name))


def test_order_details_avoids_single_partition_sort(plan_of):
    assert "SinglePartition" not in plan_of("order_details")


def test_top_customers_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject(limit=10" in plan_of("top_customers")


@pytest.mark.parametrize(
    "name", ["approx_heavy_customers", "delivery_cube", "dim_date_override"]
)
def test_shared_subplan_reuses_exchange(spark, data_dir, name):
    result = QUERIES[name](spark, str(data_dir / "sf0.001"))
    result.collect()
    assert "ReusedExchange" in physical_plan(result)


def test_checks_scan_only_order_date_from_source_orders(plan_of):
    assert get_scanned_columns(plan_of("run_checks"), "db_orders") == {"order_date"}
