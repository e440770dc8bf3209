"""Apply updates from later extracts to the stored star schema, which insert-only loads never do.

Customers and orders are updated to their latest version, and their facts are re-resolved. Changes
are staged, audited and committed like a load, so the next run completes an interrupted one. Tables
with only inserts are appended to; tables with updates are fully rewritten.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, when

from starmart.model.calendar import build_calendar, widen_bounds
from starmart.model.customers import standardize_db_customers
from starmart.model.facts import build_employee_keys, with_fact_columns
from starmart.model.orders import standardize_db_orders
from starmart.model.star import StarSchema
from starmart.model.tables import DIM_CUSTOMER, DIM_DATE, DIM_ORDER, FACT_ORDERS, Table
from starmart.model.updates import latest_versions
from starmart.operators.columns import select_existing_columns, union_all
from starmart.operators.dedupe import split_by_keys
from starmart.operators.merge import INSERTED, UNCHANGED, UPDATED
from starmart.session import run_concurrently
from starmart.storage.location import Location
from starmart.storage.scratch import materialize
from starmart.storage.versions import get_table_location
from starmart.warehouse.audit import CONSTRAINTS, LENGTH
from starmart.warehouse.batch import Batch
from starmart.warehouse.load import audit_load
from starmart.warehouse.merge import upsert_with_surrogate_keys, upsert_materialized
from starmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """Inserted and updated row counts by table, and the location of the quarantined rows."""

    inserted: dict[str, int]
    updated: dict[str, int]
    set_aside: Location
    run: int


def sync_warehouse(warehouse: Warehouse, star: StarSchema) -> SyncReport:
    """Merge the later extracts from the sources of `star`, or raise `LoadRejected`.

    Extracted rows that exceed a string length limit are quarantined and excluded from the merge.
    """
    batch = Batch(warehouse)
    extracts = {
        DIM_CUSTOMER: standardize_db_customers(
            star.sources["db_customer_updates"], "extracted_at"
        ),
        DIM_ORDER: standardize_db_orders(
            star.sources["db_order_updates"], "extracted_at"
        ),
    }
    validated = {
        table: _with_rejection_reason(df, table) for table, df in extracts.items()
    }
    quarantine = get_table_location(warehouse.report_folder(batch.run), "set_aside")
    quarantine.write(union_all(validated.values()).filter("reason != ''"))

    def merge_dimension(table: Table) -> tuple[DataFrame, int]:
        valid_df = latest_versions(
            validated[table].filter("reason = ''"), table.natural_key[0]
        )
        latest = materialize(valid_df, "latest-versions")
        return latest, _stage_upsert(batch, table, latest)

    (_, n_customers), (orders, n_orders) = run_concurrently(
        star.spark,
        lambda: merge_dimension(DIM_CUSTOMER),
        lambda: merge_dimension(DIM_ORDER),
    )
    date_bounds = batch.stored[DIM_DATE.name].selectExpr(
        "date_value first_day", "date_value last_day"
    )
    batch.offer(DIM_DATE, build_calendar(widen_bounds(date_bounds, orders)))
    facts = materialize(
        _find_facts_to_resolve(batch, orders, star.assignments), "resolved-facts"
    )
    n_facts = _stage_upsert(batch, FACT_ORDERS, facts)

    audit_load(batch)
    batch.commit()
    updated = {
        DIM_CUSTOMER.name: n_customers,
        DIM_ORDER.name: n_orders,
        FACT_ORDERS.name: n_facts,
    }
    for name, n_inserted in batch.row_counts.items():
        log.info(
            "%s: %d rows inserted, %d updated", name, n_inserted, updated.get(name, 0)
        )
    log.info("the rows that were set aside are in %s", quarantine)
    return SyncReport(batch.row_counts, updated, quarantine, batch.run)


def _with_rejection_reason(df: DataFrame, table: Table) -> DataFrame:
    """Add a `reason` column listing the violated length constraints, or an empty string if none."""
    rules = (
        r for r in CONSTRAINTS.values() if r.table == table.name and r.kind == LENGTH
    )
    violations = (when(expr(rule.broken_if), rule.name) for rule in rules)
    return df.withColumn("reason", concat_ws(", ", *violations))


def _find_facts_to_resolve(
    batch: Batch, changed_orders: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Recompute the facts of changed orders and any facts with a null customer or employee key."""
    tables = batch.grown_tables()
    unresolved = tables[FACT_ORDERS.name].filter(
        "customer_key IS NULL OR employee_key IS NULL"
    )
    ids = materialize(
        changed_orders.select("order_id").union(unresolved.select("order_id")), "ids"
    )
    candidates, _ = split_by_keys(tables[DIM_ORDER.name], ids, "order_id")
    orders = materialize(candidates.join(ids, "order_id", "left_semi"), "open-orders")
    employees = build_employee_keys(
        tables["dim_employee"], assignments, tables["dim_territory"]
    )
    return with_fact_columns(
        orders, tables[DIM_CUSTOMER.name], materialize(employees, "employees")
    )


def _stage_upsert(batch: Batch, table: Table, incoming: DataFrame) -> int:
    """Stage an upsert of `incoming` into a table and return the number of updated rows."""
    existing, (key,) = batch.stored[table.name], table.natural_key
    incoming = select_existing_columns(incoming, table.columns)
    if table.surrogate_key:
        merged = upsert_with_surrogate_keys(existing, incoming, table)
    else:
        merged = upsert_materialized(existing, incoming, key)
    changes = merged.filter(f"outcome != '{UNCHANGED}'")
    outcome_counts = dict(changes.groupBy("outcome").count().collect())
    if UPDATED in outcome_counts:
        batch.rewrite(table, merged, outcome="string")
        batch.row_counts[table.name] = outcome_counts.get(INSERTED, 0)
    elif INSERTED in outcome_counts:
        batch.stage(table, changes)
    return outcome_counts.get(UPDATED, 0)
