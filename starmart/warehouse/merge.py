"""Upserts into tables that, unlike the insert-only warehouse, track source changes.

Each table is backed by a `VersionedFolder`, so merges are atomic: an interrupted merge leaves the
previous version in place. Merging the same extracts again does not change any value.
"""

from pyspark.sql import DataFrame

from starmart.model.customers import standardize_db_customers
from starmart.model.tables import DIM_CUSTOMER, DIM_ORDER, Table
from starmart.model.updates import current_orders, latest_versions
from starmart.operators.columns import (
    Schema,
    conform_to_schema,
    create_small_df,
    union_all,
)
from starmart.operators.merge import INSERTED, UNCHANGED, get_untouched_rows, upsert
from starmart.operators.numbering import number_rows
from starmart.reports.counts import with_view_columns
from starmart.reports.trends import monthly_delivery_split
from starmart.storage.location import Location
from starmart.storage.scratch import materialize, materialized
from starmart.storage.versions import VersionedFolder

MONTHLY_SUMMARY_SCHEMA = {
    "month_start": "date",
    "delivered": "bigint",
    "not_delivered": "bigint",
}


class MergedTable:
    """A persisted table that is fully overwritten on each write."""

    def __init__(self, root: Location, schema: Schema):
        self.schema = schema
        self._folder = VersionedFolder(root)

    def exists(self) -> bool:
        return bool(self._folder.versions())

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none has been written."""
        if not self.exists():
            return create_small_df(self._folder.root.spark, self.schema)
        return self._folder.current().read(self.schema)

    def store(self, df: DataFrame, **metadata_columns: str) -> DataFrame:
        """Overwrite the table and return the written rows.

        `metadata_columns` gives the names and types of extra columns that describe this write.
        They are included in the result but are not returned by `read`.
        """
        with self._folder.new_version() as version:
            return version.write(
                conform_to_schema(df, {**self.schema, **metadata_columns})
            )


def upsert_orders(orders: MergedTable, db_order_updates: DataFrame) -> DataFrame:
    """Upsert each order's latest extract into `dim_order` and return the table with `outcome`."""
    (key,) = DIM_ORDER.natural_key
    with materialized(current_orders(db_order_updates), "latest-orders") as latest:
        return orders.store(upsert(orders.read(), latest, key), outcome="string")


def upsert_customers(
    customers: MergedTable, db_customer_updates: DataFrame
) -> DataFrame:
    """Upsert each customer's latest extract into `dim_customer` via `upsert_with_surrogate_keys`."""
    latest = standardize_db_customers(
        latest_versions(db_customer_updates, "customer_id")
    )
    with materialized(latest, "latest-customers") as incoming:
        merged = upsert_with_surrogate_keys(customers.read(), incoming, DIM_CUSTOMER)
        return customers.store(merged, outcome="string")


def upsert_materialized(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Run `upsert` and materialize the changes, so repeated reads do not compare the rows again."""
    changes = upsert(existing, incoming, key).filter(f"outcome != '{UNCHANGED}'")
    changes = materialize(changes, "changed-rows")
    return get_untouched_rows(existing, changes, key).unionByName(changes)


def upsert_with_surrogate_keys(
    existing: DataFrame, incoming: DataFrame, table: Table
) -> DataFrame:
    """Upsert into a table with a surrogate key.

    Existing keys are preserved. New rows get keys above the current maximum, in natural key order.
    """
    surrogate_key, (natural_key,) = table.surrogate_key, table.natural_key
    merged = upsert_materialized(existing, incoming, natural_key)
    is_new = f"outcome = '{INSERTED}'"
    max_key = existing.selectExpr(f"max({surrogate_key})").first()[0] or 0
    new_rows = materialize(merged.filter(is_new).drop(surrogate_key), "inserted-rows")
    inserted = number_rows(new_rows, surrogate_key, [natural_key], start=max_key + 1)
    return union_all([merged.filter(f"NOT {is_new}"), inserted])


def refresh_monthly_summary(summary: MergedTable, orders: DataFrame) -> DataFrame:
    """Rebuild the monthly summary from `orders` and return each month's old and new counts.

    This is a full refresh. An incremental update would need the same scan of the orders to find
    each changed order's previous month, and would not be idempotent.
    """
    before = summary.read().toDF(
        "month_start", "delivered_before", "not_delivered_before"
    )
    after = summary.store(monthly_delivery_split(with_view_columns(orders)))
    changed_expr = "delivered != delivered_before OR not_delivered != not_delivered_before AS changed"
    return (
        before.join(after, "month_start", "full")
        .fillna(0)
        .selectExpr("*", changed_expr)
    )
