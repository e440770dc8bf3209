"""Build the star schema from a single snapshot of the sources."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import date_parts
from starmart.model import facts, view
from starmart.model.calendar import build_calendar, date_bounds
from starmart.model.customers import CUSTOMER_SORT_COLUMNS, unify_customers
from starmart.model.employees import EMPLOYEE_SORT_COLUMNS, unify_employees
from starmart.model.orders import (
    standardize_db_orders,
    standardize_sheet_orders,
    unify_orders,
)
from starmart.model.tables import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_ORDER,
    DIM_REGION,
    DIM_TERRITORY,
    FACT_ORDERS,
    Table,
)
from starmart.model.territories import (
    REGION_SORT_COLUMNS,
    TERRITORY_SORT_COLUMNS,
    build_bridge,
    standardize_assignments,
    standardize_regions,
    standardize_territories,
    with_primary_territory,
    with_region,
)
from starmart.operators.numbering import number_by_id, number_rows
from starmart.operators.sizing import is_broadcastable
from starmart.session import map_concurrently
from starmart.sources.landed import LandedTables, Tables
from starmart.storage.scratch import materialize


class StarSchema:
    """Star schema tables as cached properties, each built from its sources on first access.

    `orders`, `customers`, `employees`, `regions` and `territories` are unified but have no
    surrogate keys. They are fully lazy and sufficient for most reports. Tables with surrogate keys
    trigger an eager pass to collect statistics on first access.

    `first_day` and `last_day` override the calendar bounds derived from the orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Tables,
        first_day: date | None = None,
        last_day: date | None = None,
    ):
        self.spark = spark
        self.sources = sources
        self.first_day = first_day
        self.last_day = last_day

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> StarSchema:
        """Create a star schema from the landed source tables in `source_dir`."""
        return cls(spark, LandedTables(spark, source_dir))

    def prepare(self, *names: str) -> dict:
        """Return the named attributes, running their statistics passes concurrently."""
        return map_concurrently(self.spark, lambda name: getattr(self, name), names)

    @cached_property
    def db_orders(self) -> DataFrame:
        return standardize_db_orders(self.sources["db_orders"])

    @cached_property
    def sheet_orders(self) -> DataFrame:
        return standardize_sheet_orders(self.sources["xl_orders"])

    @cached_property
    def union_orders(self) -> DataFrame:
        """All order rows from both sources, before deduplication."""
        return self.db_orders.unionByName(self.sheet_orders)

    @cached_property
    def orders(self) -> DataFrame:
        return unify_orders(self.db_orders, self.sheet_orders)

    @cached_property
    def customers(self) -> DataFrame:
        return unify_customers(
            self.sources["db_customers"], self.sources["xl_customers"]
        )

    @cached_property
    def employees(self) -> DataFrame:
        return unify_employees(
            self.sources["db_employees"], self.sources["xl_employees"]
        )

    @cached_property
    def regions(self) -> DataFrame:
        return standardize_regions(self.sources["db_regions"])

    @cached_property
    def territories(self) -> DataFrame:
        return standardize_territories(self.sources["db_territories"])

    @cached_property
    def assignments(self) -> DataFrame:
        return standardize_assignments(self.sources["db_employee_territories"])

    @cached_property
    def date_bounds(self) -> DataFrame:
        return date_bounds(self.sources["db_orders"], self.sources["xl_orders"])

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_calendar(self.date_bounds, self.first_day, self.last_day)

    @cached_property
    def dim_order(self) -> DataFrame:
        return self.orders.selectExpr(*DIM_ORDER.columns)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return _with_surrogate_keys(self.customers, DIM_CUSTOMER, CUSTOMER_SORT_COLUMNS)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return _with_surrogate_keys(self.employees, DIM_EMPLOYEE, EMPLOYEE_SORT_COLUMNS)

    @cached_property
    def dim_region(self) -> DataFrame:
        return _with_surrogate_keys(self.regions, DIM_REGION, REGION_SORT_COLUMNS)

    @cached_property
    def dim_territory(self) -> DataFrame:
        return self._located_territories.selectExpr(*DIM_TERRITORY.columns)

    @cached_property
    def employee_territory_bridge(self) -> DataFrame:
        self.prepare("dim_employee", "_numbered_territories")
        return build_bridge(
            self.assignments, self.dim_employee, self._numbered_territories
        )

    @cached_property
    def fact_orders_staged(self) -> DataFrame:
        dimensions = self.prepare("dim_customer", "dim_employee", "dim_order")
        return facts.build_staged_facts(
            dimensions, self.assignments, self.territories, probe=self.union_orders
        )

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._described_facts.selectExpr(*FACT_ORDERS.columns)

    @cached_property
    def order_view(self) -> DataFrame:
        """Equivalent of the warehouse order view, with date attributes derived from `order_date`."""
        joined_df = self._described_facts
        order_date = joined_df.order_date
        return view.build_order_view(
            joined_df.withColumns({"date_value": order_date, **date_parts(order_date)})
        )

    @cached_property
    def _described_facts(self) -> DataFrame:
        """Order facts enriched with dimension keys and attributes.

        Fetching keys and attributes together takes two joins, versus six via the finished fact
        table. Derived columns and columns from broadcast tables are added after those two joins.
        """
        self.prepare("_numbered_orders", "_placed_employees", "dim_customer")
        employees = self._placed_employees
        territories = self._stored_territories
        defer_territory_join = is_broadcastable(territories)
        if defer_territory_join:
            employees = employees.drop(*set(territories.columns) - {"territory_key"})
        orders = self._numbered_orders
        customers = view.select_customer_attributes(self.dim_customer)
        joined_df = facts.join_customers_and_employees(
            orders, customers, employees, probe=self.union_orders
        )
        if defer_territory_join:
            joined_df = joined_df.join(territories, "territory_key", "left")
        return facts.with_derived_measures(joined_df)

    @cached_property
    def _placed_employees(self) -> DataFrame:
        self.prepare("dim_employee", "_stored_territories")
        attributes_df = view.select_employee_attributes(self.dim_employee).drop(
            "employee"
        )
        enriched_df = with_primary_territory(
            attributes_df, self.assignments, self._stored_territories
        )
        return materialize(enriched_df, "employees")

    @cached_property
    def _numbered_orders(self) -> DataFrame:
        orders = facts.with_delivered(self.orders)
        return number_by_id(
            orders, FACT_ORDERS.surrogate_key, "order_id", self.union_orders
        )

    @cached_property
    def _stored_territories(self) -> DataFrame:
        return materialize(self._located_territories, "territories")

    @cached_property
    def _numbered_territories(self) -> DataFrame:
        key = DIM_TERRITORY.surrogate_key
        return number_rows(self.territories, key, TERRITORY_SORT_COLUMNS)

    @cached_property
    def _located_territories(self) -> DataFrame:
        self.prepare("_numbered_territories", "dim_region")
        return with_region(self._numbered_territories, self.dim_region)


def _with_surrogate_keys(
    df: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    return number_rows(df, table.surrogate_key, order_by).selectExpr(*table.columns)
