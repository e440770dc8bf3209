"""Insert-only warehouse loads.

Rows whose natural key already exists are skipped, so loads are idempotent, existing keys never
change, and an order that ships after its first load stays undelivered. Use `sync` to apply such
updates. Orders added by a stream are treated as existing rows: a load adopts them unchanged and
assigns surrogate keys to their facts.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starmart.model.calendar import build_calendar, widen_bounds
from starmart.model.customers import CUSTOMER_SORT_COLUMNS
from starmart.model.employees import EMPLOYEE_SORT_COLUMNS
from starmart.model.facts import build_employee_keys, with_fact_columns
from starmart.model.star import StarSchema
from starmart.model.tables import (
    EMPLOYEE_TERRITORY_BRIDGE,
    DIM_CUSTOMER,
    DIM_DATE,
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
    with_region,
)
from starmart.operators.columns import union_all
from starmart.operators.dedupe import (
    deduplicate_by_key,
    build_new_id_bitmasks,
    filter_new_rows,
    filter_by_bitmasks,
)
from starmart.session import map_concurrently, run_concurrently
from starmart.storage.scratch import materialize, materialized
from starmart.warehouse.audit import CONSTRAINTS, broken_rows, find_violations
from starmart.warehouse.batch import Batch
from starmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The staged row counts of a load and any constraint violations that caused its rejection.

    `offered` and `broken` count staged and invalid rows by table. `violations` counts by constraint
    name. `n_adopted` is the number of streamed orders adopted by the load.
    """

    run: int
    offered: dict[str, int]
    violations: dict[str, int] = field(default_factory=dict)
    broken: dict[str, int] = field(default_factory=dict)
    n_adopted: int = 0

    @property
    def inserted(self) -> dict[str, int]:
        """Inserted row counts by table: all staged rows, or zero if the load was rejected."""
        return dict.fromkeys(self.offered, 0) if self.violations else self.offered


class LoadRejected(Exception):
    """A load violated a constraint and was not committed. Its rows stay staged for inspection."""

    def __init__(self, report: LoadReport):
        summary = ", ".join(
            f"{name} ({count})" for name, count in sorted(report.violations.items())
        )
        super().__init__(f"load {report.run} was rejected because it breaks {summary}")
        self.report = report


def load_warehouse(
    warehouse: Warehouse, star: StarSchema, audit: bool = True
) -> LoadReport:
    """Insert new rows into all eight tables, or raise `LoadRejected` and insert nothing."""
    return commit_load(stage_load(warehouse, star), audit)


def try_load(warehouse: Warehouse, star: StarSchema) -> LoadReport:
    """Run `load_warehouse`; on rejection, log an error and return the report instead of raising."""
    try:
        return load_warehouse(warehouse, star)
    except LoadRejected as error:
        log.error("%s", error)
        return error.report


def stage_load(warehouse: Warehouse, star: StarSchema) -> Batch:
    """Stage new rows for all eight tables without committing them, e.g. for a dry run."""
    batch = Batch(warehouse)
    if (streamed := warehouse.waiting_orders()) is not None:
        streamed = materialize(streamed, "streamed-orders")
        batch.n_adopted = streamed.count()
    _stage_dimensions(batch, star, streamed)
    run_concurrently(
        warehouse.spark,
        lambda: _stage_bridge(batch, star.assignments),
        lambda: _stage_facts(batch, star.assignments, streamed),
    )
    return batch


def load_dimension(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    audit: bool = True,
) -> LoadReport:
    """Insert the first row, by `order_by`, of each new natural key into a dimension."""
    (key,) = table.natural_key
    batch = Batch(warehouse)
    batch.offer(table, deduplicate_by_key(df, key, *order_by), order_by)
    return commit_load(batch, audit)


def load_fact(
    warehouse: Warehouse, assignments: DataFrame, audit: bool = True
) -> LoadReport:
    """Insert missing facts for stored orders, resolving keys against the stored dimensions."""
    batch = Batch(warehouse)
    _stage_facts(batch, assignments)
    return commit_load(batch, audit)


def commit_load(batch: Batch, audit: bool = True) -> LoadReport:
    """Commit a staged batch, or raise `LoadRejected` if it fails the audit."""
    if audit:
        audit_load(batch)
    batch.commit()
    for name, n_rows in batch.row_counts.items():
        log.info("load %d inserted %d rows into %s", batch.run, n_rows, name)
    log.info("load %d took over %d streamed orders", batch.run, batch.n_adopted)
    return LoadReport(batch.run, batch.row_counts, n_adopted=batch.n_adopted)


def audit_load(batch: Batch) -> None:
    """Raise `LoadRejected` if committing the staged rows would violate a constraint."""
    if not batch.staged:
        return
    tables = batch.grown_tables()
    violations = dict(find_violations(tables, batch.staged).collect())
    if not violations:
        return
    violated_rules = [CONSTRAINTS[name] for name in violations]

    def count_invalid_rows(table_name: str) -> int:
        rules = [rule for rule in violated_rules if rule.table == table_name]
        return broken_rows(batch.staged[table_name], rules, tables).count()

    affected_tables = {rule.table for rule in violated_rules} & batch.staged.keys()
    invalid_counts = map_concurrently(
        batch.warehouse.spark, count_invalid_rows, affected_tables
    )
    raise LoadRejected(
        LoadReport(batch.run, batch.row_counts, violations, invalid_counts)
    )


def _stage_dimensions(
    batch: Batch, star: StarSchema, streamed: DataFrame | None
) -> None:
    bounds = (
        star.date_bounds
        if streamed is None
        else widen_bounds(star.date_bounds, streamed)
    )

    def stage_regions_and_territories() -> None:
        batch.offer(DIM_REGION, star.regions, REGION_SORT_COLUMNS)
        territories = with_region(star.territories, batch.grown(DIM_REGION.name))
        batch.offer(DIM_TERRITORY, territories, TERRITORY_SORT_COLUMNS)

    run_concurrently(
        star.spark,
        lambda: _stage_orders(batch, star, streamed),
        lambda: batch.offer(DIM_CUSTOMER, star.customers, CUSTOMER_SORT_COLUMNS),
        lambda: batch.offer(DIM_EMPLOYEE, star.employees, EMPLOYEE_SORT_COLUMNS),
        lambda: batch.offer(
            DIM_DATE, build_calendar(bounds, star.first_day, star.last_day)
        ),
        stage_regions_and_territories,
    )


def _stage_orders(batch: Batch, star: StarSchema, streamed: DataFrame | None) -> None:
    """Stage new and streamed orders.

    Most orders in an incremental load already exist, and are filtered out without being shuffled.
    """
    adopted = [streamed.selectExpr(*DIM_ORDER.columns)] if batch.n_adopted else []
    if batch.warehouse.is_empty(DIM_ORDER.name) and not adopted:
        batch.offer(DIM_ORDER, star.orders)
        return
    existing = union_all([batch.stored[DIM_ORDER.name], *adopted])
    with materialized(
        build_new_id_bitmasks(star.union_orders, existing, "order_id"), "new-ids"
    ) as new_ids:
        new_orders = (
            []
            if new_ids.isEmpty()
            else [filter_by_bitmasks(star.orders, new_ids, "order_id")]
        )
        if new_orders or adopted:
            batch.stage(DIM_ORDER, union_all(new_orders + adopted))


def _stage_bridge(batch: Batch, assignments: DataFrame) -> None:
    employees = batch.grown(DIM_EMPLOYEE.name)
    territories = batch.grown(DIM_TERRITORY.name)
    batch.offer(
        EMPLOYEE_TERRITORY_BRIDGE, build_bridge(assignments, employees, territories)
    )


def _stage_facts(
    batch: Batch, assignments: DataFrame, streamed: DataFrame | None = None
) -> None:
    """Stage facts from the orders as stored, resolving keys against stored and staged dimensions.

    Facts of `streamed` orders keep the foreign keys assigned by the stream.
    """
    orders = _find_orders_without_facts(batch)
    if orders is None:
        return
    tables = batch.grown_tables()
    employee_keys = build_employee_keys(
        tables[DIM_EMPLOYEE.name], assignments, tables[DIM_TERRITORY.name]
    )
    with materialized(employee_keys, "employee-keys") as employees:
        facts = with_fact_columns(orders, tables[DIM_CUSTOMER.name], employees)
        if streamed is not None:
            facts = union_all(
                [filter_new_rows(facts, streamed, FACT_ORDERS.natural_key), streamed]
            )
        batch.stage(FACT_ORDERS, facts, measure_on=orders)


def _find_orders_without_facts(batch: Batch) -> DataFrame | None:
    """Return the orders that have no fact row.

    These are usually just the staged orders. Comparing row counts confirms this without joining
    the large tables.
    """
    orders = batch.stored[DIM_ORDER.name]
    facts = batch.stored[FACT_ORDERS.name]
    if batch.warehouse.is_empty(DIM_ORDER.name) or orders.count() == facts.count():
        return batch.staged.get(DIM_ORDER.name)
    return filter_new_rows(batch.grown(DIM_ORDER.name), facts, FACT_ORDERS.natural_key)
