"""Tests for warehouse loading, auditing, merging and publishing. Faults and crashes are simulated."""

import shutil
from collections import ChainMap, Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, raise_error

from starmart.model.star import StarSchema
from starmart.model.tables import DIM_CUSTOMER, DIM_ORDER, TABLES
from starmart.model.view import star_join
from starmart.sources.schemas import DB_REGIONS, DB_TERRITORIES
from starmart.storage.location import Location
from starmart.warehouse import merge
from starmart.warehouse.load import (
    load_dimension,
    load_fact,
    load_warehouse,
    stage_load,
)
from starmart.warehouse.store import StaleLoad, Warehouse
from starmart.warehouse.sync import sync_warehouse
from tests.support.frames import collect_multiset, make_df, rows_of


class SimulatedCrash(Exception):
    pass


class CrashingWarehouse(Warehouse):
    """Warehouse that simulates a crash after publishing only the last file of a given table."""

    def __init__(self, root, crash_table):
        super().__init__(root)
        self.stop_in = crash_table

    def publish_table(self, run, name):
        if name == self.stop_in:
            target = Path(self.root.path, name, f"load_run={run}")
            target.mkdir()
            file = max(Path(self.staging(run).path, name).glob("*.parquet"))
            file.rename(target / file.name)
            raise SimulatedCrash
        super().publish_table(run, name)


def collect_snapshot(warehouse):
    return {name: collect_multiset(df) for name, df in warehouse.snapshot().items()}


def list_table_files(warehouse):
    return {
        file for name in TABLES for file in Path(warehouse.root.path, name).rglob("*")
    }


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return StarSchema.from_folder(spark, small_dir)


@pytest.fixture(scope="module")
def pristine(spark, star, tmp_path_factory):
    """Return a shared warehouse loaded from the small dataset. Tests must not modify it."""
    warehouse = Warehouse(Location(spark, str(tmp_path_factory.mktemp("warehouse"))))
    load_warehouse(warehouse, star)
    return warehouse


@pytest.fixture
def loaded(pristine, folder):
    shutil.copytree(pristine.root.path, folder.path, dirs_exist_ok=True)
    return Warehouse(folder)


def test_create_writes_empty_tables_with_declared_schemas(folder):
    Warehouse(folder).create()
    for name, table in TABLES.items():
        assert dict((folder / name).read().drop("load_run").dtypes) == table.schema
    assert set(Warehouse(folder).row_counts().values()) == {0}


def test_load_writes_all_model_tables(pristine, star):
    assert collect_snapshot(pristine) == {
        name: collect_multiset(df) for name, df in star.prepare(*TABLES).items()
    }
    assert rows_of(pristine.sql("SELECT sum(orders_delivered) FROM fact_orders")) == [
        (3,)
    ]


def test_load_is_idempotent(loaded, star):
    files_before = list_table_files(loaded)
    assert set(load_warehouse(loaded, star).inserted.values()) == {0}
    assert list_table_files(loaded) == files_before


def test_new_regions_and_territories_continue_surrogate_key_sequence(
    spark, loaded, small
):
    overrides = {
        "db_regions": make_df(spark, DB_REGIONS, [(1, "Polar"), (9, "West")]),
        "db_territories": make_df(
            spark, DB_TERRITORIES, [("001", "Ice", 1), ("002", "Bay", 9)]
        ),
    }
    load_warehouse(loaded, StarSchema(spark, ChainMap(overrides, small)))
    inserted_df = loaded.read("dim_territory").filter("territory_key > 2")
    assert sorted(rows_of(inserted_df)) == [(3, "001", "Ice", 3), (4, "002", "Bay", 2)]


def test_dimension_and_fact_tables_load_independently(spark, loaded, star):
    schema = {"order_id": "double", "customer_code": "string", "line": "int"}
    orders = make_df(
        spark,
        schema,
        [(30, "AAA", 2), (30, "BBB", 1), (10, "CCC", 3), (None, "AAA", 4)],
    )
    assert (
        load_dimension(loaded, DIM_ORDER, orders, ["line"]).inserted["dim_order"] == 1
    )
    assert (
        load_dimension(loaded, DIM_ORDER, orders, ["line"]).inserted["dim_order"] == 0
    )
    load_fact(loaded, star.assignments)
    inserted_df = loaded.read("fact_orders").filter("fact_key > 6")
    assert rows_of(inserted_df, "fact_key", "order_id", "customer_key") == [(7, 30, 2)]


def test_upsert_orders_is_idempotent(star, small, folder):
    orders = merge.MergedTable(folder, DIM_ORDER.schema)
    orders.store(star.dim_order)
    first_result, second_result = (
        merge.upsert_orders(orders, small["db_order_updates"]) for _ in range(2)
    )
    changed_df = first_result.filter("outcome != 'unchanged'")
    assert dict(rows_of(changed_df, "order_id", "outcome")) == {
        5: "inserted",
        11: "updated",
    }
    assert collect_multiset(second_result, "outcome") == {("unchanged",): 7}
    assert collect_multiset(orders.read()) == collect_multiset(
        first_result.drop("outcome")
    )


def test_upsert_customers_is_atomic_and_preserves_surrogate_keys(star, small, folder):
    customers = merge.MergedTable(folder, DIM_CUSTOMER.schema)
    customers.store(star.dim_customer)
    updates = small["db_customer_updates"]
    failing_df = updates.withColumn("city", raise_error(lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        merge.upsert_customers(customers, failing_df)
    assert collect_multiset(customers.read()) == collect_multiset(star.dim_customer)

    for _ in range(2):
        merge.upsert_customers(customers, updates)
        companies = dict(rows_of(customers.read(), "customer_key", "company"))
        assert companies == {
            1: "Alpha Renamed",
            2: "Beta",
            3: None,
            4: "Alpha",
            5: "Zeta",
        }


def test_refresh_monthly_summary_is_idempotent(spark, star, folder):
    summary = merge.MergedTable(folder, merge.MONTHLY_SUMMARY_SCHEMA)
    summary.store(
        make_df(
            spark,
            merge.MONTHLY_SUMMARY_SCHEMA,
            [("2023-12-01", 1, 0), ("2024-01-01", 1, 1)],
        )
    )
    first_result, second_result = (
        merge.refresh_monthly_summary(summary, star.dim_order) for _ in range(2)
    )
    assert sorted(rows_of(first_result)) == [
        (date(2023, 12, 1), 1, 0, 0, 0, True),
        (date(2024, 1, 1), 1, 1, 1, 1, False),
        (date(2024, 2, 1), 0, 0, 2, 1, True),
    ]
    assert collect_multiset(second_result, "changed") == {(False,): 2}


def test_stale_load_cannot_commit_after_newer_load(star, folder):
    stale_load, newer_load = (stage_load(Warehouse(folder), star) for _ in range(2))
    newer_load.commit()
    with pytest.raises(StaleLoad):
        stale_load.commit()
    assert collect_multiset(
        Warehouse(folder).read("fact_orders"), "fact_key"
    ) == Counter(zip(range(1, 7)))


def test_sync_reports_changes_and_rejected_rows(spark, loaded, small):
    overlong_updates = small["db_customer_updates"].withColumn(
        "company_name", lit("x" * 256)
    )
    newer_updates = overlong_updates.withColumn(
        "extracted_at", expr("extracted_at + INTERVAL 1 DAY")
    )
    overrides = {
        "db_customer_updates": small["db_customer_updates"].union(newer_updates)
    }
    report = sync_warehouse(loaded, StarSchema(spark, ChainMap(overrides, small)))
    assert report.updated == {"dim_customer": 1, "dim_order": 1, "fact_orders": 2}
    assert +Counter(report.inserted) == {
        "dim_date": 3,
        **dict.fromkeys(report.updated, 1),
    }
    assert collect_multiset(report.set_aside.read(), "reason") == {
        ("dim_customer.length.company",): 2
    }
    facts = star_join(loaded.snapshot()).filter("order_id <= 12").orderBy("fact_key")
    assert rows_of(facts, "fact_key", "order_id", "company", "orders_delivered") == [
        (1, 10, "Alpha Renamed", 1),
        (2, 11, "Beta", 1),
        (3, 12, "Zeta", 1),
        (7, 5, "Zeta", 0),
    ]
