"""Diagnostics for orders that are unmatched, dropped or left stale by the warehouse load."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from starmart.functions.codes import normalize_code
from starmart.model.facts import join_customers_and_employees
from starmart.model.star import StarSchema
from starmart.model.tables import DIM_ORDER
from starmart.model.territories import with_primary_territory
from starmart.operators.columns import (
    differing_columns,
    drop_null_keys,
    select_existing_columns,
)
from starmart.operators.lookup import join_dimension
from starmart.sources.schemas import DB
from starmart.storage.scratch import materialize
from starmart.storage.versions import VersionedFolder

log = logging.getLogger(__name__)

EXAMPLE_SIZE = 200

_COMPARED_COLUMNS = [
    name for name in DIM_ORDER.columns if name not in DIM_ORDER.primary_key
]

# Maps each quarantine reason to its SQL condition and the code to investigate.
_REASONS = {
    "no_customer": ("customer_code IS NULL", "NULL"),
    "unknown_customer": (
        "customer_code IS NOT NULL AND known_customer IS NULL",
        "customer_code",
    ),
    "no_employee": ("employee_code IS NULL", "NULL"),
    "unknown_employee": (
        "employee_code IS NOT NULL AND known_employee IS NULL",
        "employee_code",
    ),
    "no_territory": ("known_employee AND territory_code IS NULL", "employee_code"),
    "no_region": (
        "territory_code IS NOT NULL AND known_region IS NULL",
        "territory_code",
    ),
    "no_date": ("order_date IS NULL", "NULL"),
}


def missing_customer_rows(view: DataFrame, limit: int = EXAMPLE_SIZE) -> DataFrame:
    """Return the first `limit` orders by id whose customer, company or city is missing."""
    incomplete_orders = view.filter("company IS NULL OR customer_city IS NULL")
    columns = ("order_id", "date_value", "customer_key", "company", "customer_city")
    return (
        select_existing_columns(incomplete_orders, columns)
        .orderBy("order_id")
        .limit(limit)
    )


def unresolved_orders(star: StarSchema) -> DataFrame:
    """Return orders whose fact has a null foreign key, with one row per order and reason."""
    regions = star.regions.selectExpr("region_code", "true AS known_region")
    employees_with_territory = with_primary_territory(
        star.employees.selectExpr("employee_code", "true AS known_employee"),
        star.assignments,
        star.territories.join(regions, "region_code", "left"),
    )
    employees = materialize(employees_with_territory, "employees")
    customers = star.customers.selectExpr("customer_code", "true AS known_customer")
    reason_structs = ", ".join(
        f"named_struct('reason', '{reason}', 'code', CAST({code} AS string), 'applies', {condition})"
        for reason, (condition, code) in _REASONS.items()
    )
    is_unresolved = " OR ".join(f"({condition})" for condition, _ in _REASONS.values())
    return (
        join_customers_and_employees(
            star.orders, customers, employees, probe=star.union_orders
        )
        .filter(is_unresolved)
        .selectExpr("order_id", f"inline(array({reason_structs}))", "source")
        .filter("applies")
        .drop("applies")
    )


def quarantine_orders(star: StarSchema, staging: VersionedFolder) -> DataFrame:
    """Overwrite the `unresolved_orders` staging table and log its row count per reason.

    The table is for review only. Quarantined orders remain in the fact table.
    """
    (quarantined,) = staging.replace(
        {"unresolved_orders": unresolved_orders(star)}
    ).values()
    for reason, n_orders in sorted(quarantined.groupBy("reason").count().collect()):
        log.warning("%d orders quarantined as %s", n_orders, reason)
    return quarantined


def suggest_customer_codes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Suggest a customer for each unknown code in `orders` by comparing normalized codes.

    A match is returned only if exactly one customer has the same normalized code.
    """
    normalized = normalize_code("customer_code")
    candidates = (
        customers.groupBy(normalized.alias("normalized_code"))
        .agg(expr("count(*) AS n_candidates"), expr("min(customer_code) AS candidate"))
        .filter("normalized_code != ''")
    )
    return (
        drop_null_keys(orders, "customer_code")
        .groupBy("customer_code")
        .agg(expr("count(*) AS n_orders"))
        .join(customers, "customer_code", "left_anti")
        .withColumn("normalized_code", normalized)
        .join(candidates, "normalized_code", "left")
        .selectExpr(
            "customer_code",
            "normalized_code",
            "n_orders",
            "coalesce(n_candidates, 0) AS n_candidates",
            "IF(n_candidates = 1, candidate, NULL) AS matched_code",
        )
    )


def find_dropped_order_rows(sheet_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Return dropped sheet rows with the reason and the columns that differ from the retained row."""
    retained_orders = orders.selectExpr(
        "order_id",
        f"struct(source, file_name, row_no, {', '.join(_COMPARED_COLUMNS)}) AS winner",
    )
    sheet_rows = sheet_orders.selectExpr(
        "file_name", "row_no", "order_id", *_COMPARED_COLUMNS
    ).distinct()
    joined = join_dimension(
        sheet_rows, retained_orders, "order_id", ["file_name", "row_no"], sheet_orders
    ).alias("sheet")
    reason = f"""
        CASE WHEN order_id IS NULL THEN 'no_id'
             WHEN winner.source = '{DB}' THEN 'in_database'
             ELSE 'repeated' END AS reason"""
    column_diff = when(
        joined.order_id.isNotNull(),
        differing_columns("sheet", "winner", _COMPARED_COLUMNS),
    )
    return (
        joined.filter(
            "NOT (file_name <=> winner.file_name AND row_no <=> winner.row_no)"
        )
        .withColumn("differing", column_diff)
        .selectExpr("file_name", "row_no", "order_id", reason, "differing")
    )


def find_stale_orders(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return stored orders that have since changed, which an insert-only load never updates."""
    delivered_change = (
        "int(latest.shipped_date IS NOT NULL) - int(stored.shipped_date IS NOT NULL)"
    )
    return (
        stored.alias("stored")
        .join(current.alias("latest"), "order_id")
        .withColumn(
            "differing", differing_columns("stored", "latest", _COMPARED_COLUMNS)
        )
        .filter("differing != ''")
        .selectExpr(
            "order_id",
            "differing",
            f"{delivered_change} AS delivered_change",
            "extracted_at",
        )
    )
