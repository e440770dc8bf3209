"""Tests for the data quality checks, using clean data and injected faults."""

import logging
from collections import ChainMap

import pytest

from starmart.model.star import StarSchema
from starmart.quality import checks, reconcile, unmatched
from starmart.storage.scratch import materialize
from starmart.storage.versions import VersionedFolder
from tests.support.frames import rows_of

FAULT_CASES = {
    "date_coverage": ("dim_date", lambda df: df.filter("date_key != 20240229"), 2),
    "unique_customer_code": ("dim_customer", lambda df: df.union(df).union(df), 4),
    "unique_employee_code": ("dim_employee", lambda df: df.union(df.limit(1)), 1),
    "unique_order_id": ("dim_order", lambda df: df.replace(11, 10, "order_id"), 1),
    "fact_completeness": (
        "fact_orders_staged",
        lambda df: df.filter("order_id != 10"),
        1,
    ),
    "flag_sum": (
        "fact_orders_staged",
        lambda df: df.replace(0, None, "orders_delivered"),
        3,
    ),
}


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return StarSchema.from_folder(spark, small_dir)


@pytest.fixture(scope="module")
def staged(star):
    tables = star.prepare("dim_date", "fact_orders_staged", *checks.UNIQUE_KEYS)
    return {name: materialize(df, name) for name, df in tables.items()}


def test_clean_model_passes_with_warnings(star, staged):
    results = checks.check_model(staged, star.union_orders)
    checks.enforce_checks(results)
    assert dict(rows_of(results.filter("observed > 0"), "check_name", "observed")) == {
        "unmapped_customer": 2,
        "unmapped_employee": 1,
        "unmapped_region": 2,
        "unmapped_territory": 2,
    }


@pytest.mark.parametrize("check", FAULT_CASES)
def test_injected_fault_fails_only_matching_check(star, staged, check):
    table, inject_fault, expected_count = FAULT_CASES[check]
    results = checks.check_model(
        {**staged, table: inject_fault(staged[table])}, star.union_orders
    )
    with pytest.raises(checks.ChecksFailed) as exc_info:
        checks.enforce_checks(results)
    assert exc_info.value.failures == {check: expected_count}


def test_reconcile_counts_rows_and_samples_lowest_keys(small):
    summary, samples = reconcile.reconcile(small, limit=2)
    assert sorted(rows_of(summary)) == [
        ("customers", "db", 3, 3),
        ("customers", "xl", 1, 1),
        ("employees", "db", 2, 1),
        ("employees", "xl", 2, 1),
        ("orders", "db", 4, 3),
        ("orders", "xl", 3, 2),
    ]
    order_samples = samples.filter("table_name = 'orders'").collect()
    sampled_keys = [(row.source, row.position, row.key_text) for row in order_samples]
    assert sampled_keys == [
        ("db", 1, "10"),
        ("db", 2, "12"),
        ("xl", 1, "20"),
        ("xl", 2, "21"),
    ]
    assert '"customer_id":"ZZZ"' in order_samples[1].row_json


def test_reconcile_matches_null_keys_and_reports_zero_for_empty_table(small):
    overrides = {
        "db_orders": small["db_orders"].replace(10, None, "order_id"),
        "xl_orders": small["xl_orders"].replace([20, 21], None, "order_id"),
        "db_employees": small["db_employees"].limit(0),
        "xl_employees": small["xl_employees"].replace(2, None, "id"),
    }
    summary, samples = reconcile.reconcile(ChainMap(overrides, small))
    assert sorted(rows_of(summary.filter("table_name != 'customers'"))) == [
        ("employees", "db", 0, 0),
        ("employees", "xl", 2, 2),
        ("orders", "db", 4, 2),
        ("orders", "xl", 3, 0),
    ]
    assert rows_of(samples.filter("table_name = 'employees'"), "key_text") == [
        ("3",),
        (None,),
    ]


def test_quarantine_writes_unresolved_orders_and_logs_reasons(star, folder, caplog):
    with caplog.at_level(logging.WARNING, "starmart"):
        unmatched.quarantine_orders(star, VersionedFolder(folder))
    assert sorted(rows_of(VersionedFolder(folder).read("unresolved_orders"))) == [
        (12, "unknown_customer", "ZZZ", "db"),
        (13, "no_date", None, "db"),
        (13, "no_employee", None, "db"),
        (21, "no_territory", "EMP_3", "xl"),
    ]
    assert "1 orders quarantined as no_territory" in caplog.messages
