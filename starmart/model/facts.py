"""Build the order fact table at its staging and warehouse grains."""

from pyspark.sql import DataFrame

from starmart.functions.dates import date_key
from starmart.functions.measures import delivery_flags
from starmart.model.territories import with_primary_territory, with_territory_number
from starmart.operators.lookup import join_dimensions
from starmart.sources.landed import Tables
from starmart.storage.scratch import materialize

STAGED_FACT_COLUMNS = (
    "order_id",
    "customer_key",
    "employee_key",
    "orders_delivered",
    "orders_not_delivered",
    "source_region_id",
    "source_territory_id",
    "date_key",
)


def join_customers_and_employees(
    orders: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    probe: DataFrame | None = None,
    customers_first: bool = False,
) -> DataFrame:
    """Left join orders to employees and customers. Unmatched codes produce nulls.

    Join order matters: the first dimension's columns are carried through the second join's shuffle.
    """
    lookups = [("employee_code", employees), ("customer_code", customers)]
    ordered_lookups = dict(reversed(lookups) if customers_first else lookups)
    return join_dimensions(orders, ordered_lookups, ["order_id"], probe)


def with_measures(orders: DataFrame) -> DataFrame:
    """Add both delivery measures and the `date_key` of the order date."""
    return with_derived_measures(with_delivered(orders))


def with_delivered(orders: DataFrame) -> DataFrame:
    """Add `orders_delivered`, the only fact column that needs `shipped_date`."""
    delivered, _ = delivery_flags(orders.shipped_date)
    return orders.withColumn("orders_delivered", delivered)


def with_derived_measures(orders: DataFrame) -> DataFrame:
    """Add `orders_not_delivered` and `date_key` to the output of `with_delivered`.

    Both columns can be deferred until after all shuffles.
    """
    return orders.withColumns(
        {
            "orders_not_delivered": 1 - orders.orders_delivered,
            "date_key": date_key(orders.order_date),
        }
    )


def build_staged_facts(
    dimensions: Tables,
    assignments: DataFrame,
    territories: DataFrame,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Build staged facts with one row per order and employee territory assignment.

    Orders without an assignment produce a single row. Territories and regions keep their source
    IDs. Assignments are pre-joined to employees, so orders need only one join for all three tables
    and the fan-out happens last.
    """
    employees = build_employee_assignments(
        dimensions["dim_employee"], assignments, territories
    )
    lookups = {
        "customer_code": _select_customer_keys(dimensions["dim_customer"]),
        "employee_code": materialize(employees, "employee-assignments"),
    }
    facts = join_dimensions(
        with_measures(dimensions["dim_order"]), lookups, ["order_id"], probe
    )
    return facts.selectExpr(*STAGED_FACT_COLUMNS)


def build_employee_assignments(
    dim_employee: DataFrame, assignments: DataFrame, territories: DataFrame
) -> DataFrame:
    """Return the employee code and key with the source territory and region IDs per assignment.

    Employees without an assignment get a single row with null IDs.
    """
    region_lookup = with_territory_number(territories).selectExpr(
        "territory_number", "region_id"
    )
    assignments_with_region = assignments.join(
        region_lookup, "territory_number", "left"
    )
    return dim_employee.join(
        assignments_with_region, "employee_code", "left"
    ).selectExpr(
        "employee_code",
        "employee_key",
        "territory_number AS source_territory_id",
        "region_id AS source_region_id",
    )


def build_employee_keys(
    dim_employee: DataFrame, assignments: DataFrame, dim_territory: DataFrame
) -> DataFrame:
    """Build a lookup from employee code to the employee, primary territory and region keys."""
    enriched_df = with_primary_territory(dim_employee, assignments, dim_territory)
    return enriched_df.selectExpr(
        "employee_code", "employee_key", "territory_key", "region_key"
    )


def with_fact_columns(
    orders: DataFrame,
    dim_customer: DataFrame,
    employees: DataFrame,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the measures and foreign keys of the warehouse fact table.

    `employees` must have the columns returned by `build_employee_keys`.
    """
    orders = with_delivered(orders)
    customers = _select_customer_keys(dim_customer)
    joined_df = join_customers_and_employees(
        orders, customers, employees, probe, customers_first=True
    )
    return with_derived_measures(joined_df)


def _select_customer_keys(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.selectExpr("customer_code", "customer_key")
