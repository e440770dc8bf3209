"""Additive order counts that support multi-stage aggregation.

Aggregating by customer or employee before joining their attributes shuffles one row per key
instead of one per order, and avoids join skew even if one customer has a third of all orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from starmart.functions import ColumnOrName
from starmart.functions.measures import delivery_flags
from starmart.model.star import StarSchema
from starmart.model.territories import with_primary_territory, with_region
from starmart.model.view import (
    select_customer_attributes,
    select_employee_attributes,
    with_clean_country,
)

# Maps each count measure to the expression summed over the order view.
COUNT_MEASURES = {
    "total_orders": "1",
    "delivered": "delivered_flag",
    "not_delivered": "not_delivered_flag",
}


def get_measure_expressions(rows: DataFrame) -> dict[str, str]:
    """Return the expression to sum for each measure, given order-level or pre-aggregated rows."""
    return (
        {name: name for name in COUNT_MEASURES}
        if "total_orders" in rows.columns
        else COUNT_MEASURES
    )


def aggregate_counts(rows: DataFrame, *group_by: ColumnOrName) -> DataFrame:
    """Sum the count measures per group, from the order view or a finer-grained aggregate."""
    return rows.groupBy(*group_by).agg(*_sums(rows))


def aggregate_grouping_sets(
    rows: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate all grouping sets in one pass. `counted_by` names the first column of a row's set."""
    cases = " ".join(
        f"WHEN grouping({keys[0]}) = 0 THEN '{keys[0]}'" for keys in grouping_sets
    )
    grouped = rows.groupingSets(
        grouping_sets, *(column for keys in grouping_sets for column in keys)
    )
    return grouped.agg(*_sums(rows), F.expr(f"CASE {cases} END AS counted_by"))


def with_view_columns(orders: DataFrame) -> DataFrame:
    """Add the order view columns that can be derived without joining a dimension."""
    delivered, not_delivered = delivery_flags(orders.shipped_date)
    return orders.withColumns(
        {
            "date_value": orders.order_date,
            "year": year(orders.order_date),
            "delivered_flag": delivered,
            "not_delivered_flag": not_delivered,
        }
    )


def get_customer_attributes(star: StarSchema) -> DataFrame:
    """Return each customer's code, company, city and country as shown in the order view."""
    return with_clean_country(select_customer_attributes(star.customers))


def get_employee_attributes(star: StarSchema) -> DataFrame:
    """Return each employee's code, name, territory and region as shown in the order view."""
    territories = with_region(star.territories, star.regions)
    return with_primary_territory(
        select_employee_attributes(star.employees), star.assignments, territories
    )


def aggregate_with_attributes(
    orders: DataFrame, attributes: DataFrame, join_key: str, *group_by: str
) -> DataFrame:
    """Count orders by `join_key` and `group_by`, then left join `attributes` (null if unmatched)."""
    return aggregate_counts(with_view_columns(orders), join_key, *group_by).join(
        attributes, join_key, "left"
    )


def _sums(rows: DataFrame) -> list[Column]:
    return [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in get_measure_expressions(rows).items()
    ]
