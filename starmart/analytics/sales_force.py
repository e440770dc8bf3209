"""Delivery metrics by sales team, territory and territory group.

Orders are pre-aggregated per employee to avoid fan-out through the many-to-many bridge table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from starmart.functions.codes import EMPLOYEE_PREFIX, prefixed_code
from starmart.model.star import StarSchema
from starmart.model.territories import join_assigned_territories, with_primary_territory
from starmart.operators.components import connected_components
from starmart.operators.hierarchy import compute_subtree_sums
from starmart.reports.counts import with_view_columns, aggregate_counts


def team_deliveries(db_employees: DataFrame, orders: DataFrame) -> DataFrame:
    """Return team size and order counts for each employee plus all direct and indirect reports."""
    employees = db_employees.withColumn(
        "employee_code", prefixed_code(EMPLOYEE_PREFIX, "employee_id")
    )
    nodes = employees.join(
        _count_orders_by_employee(orders), "employee_code", "left"
    ).selectExpr(
        "employee_code",
        "employee_id AS node",
        "reports_to AS parent",
        "1L AS members",
        "coalesce(total_orders, 0) AS orders",
        "coalesce(delivered, 0) AS delivered",
    )
    return compute_subtree_sums(nodes, ["members", "orders", "delivered"]).selectExpr(
        "employee_code",
        "total_members AS team_size",
        "delivered AS own_delivered",
        "total_orders AS team_orders",
        "total_delivered AS team_delivered",
    )


def territory_coverage(star: StarSchema) -> DataFrame:
    """Return each territory's credited orders and the total orders of its assigned employees."""
    employee_totals = (
        with_primary_territory(star.employees, star.assignments, star.territories)
        .selectExpr("employee_code", "territory_code AS home_code")
        .join(_count_orders_by_employee(star.orders), "employee_code", "left")
    )
    coverage = (
        _get_employee_territories(star)
        .join(employee_totals, "employee_code")
        .groupBy("territory_code")
        .agg(
            expr("count(*) AS n_employees"),
            expr("sum(total_orders) AS covered_orders"),
            expr("sum(delivered) AS covered_delivered"),
            expr(
                "sum(IF(territory_code = home_code, total_orders, 0)) AS credited_orders"
            ),
        )
    )
    territories = star.territories.select("territory_code", "territory_name")
    return territories.join(coverage, "territory_code", "left").fillna(0)


def territory_groups(star: StarSchema) -> DataFrame:
    """Group territories connected by shared employees and return each with its group's totals.

    Each of an employee's territories gets an edge to the one with the smallest code. This yields
    the same connected components without generating all pairs.
    """
    assignments = _get_employee_territories(star).join(
        star.employees, "employee_code", "left_semi"
    )
    anchors = assignments.groupBy("employee_code").agg(
        expr("min(territory_code) AS anchor")
    )
    edges = assignments.join(anchors, "employee_code").select(
        "territory_code", "anchor"
    )
    components = connected_components(edges).toDF("territory_code", "component")
    anchor_totals = (
        anchors.join(_count_orders_by_employee(star.orders), "employee_code", "left")
        .groupBy(anchors.anchor.alias("territory_code"))
        .agg(expr("count(*) AS employees"), expr("sum(delivered) AS delivered"))
    )
    territories = (
        star.territories.join(components, "territory_code", "left")
        .withColumn("group_code", coalesce("component", "territory_code"))
        .select("territory_code", "group_code")
    )
    group_totals = (
        territories.join(anchor_totals, "territory_code", "left")
        .groupBy("group_code")
        .agg(
            expr("count(*) AS group_territories"),
            expr("coalesce(sum(employees), 0) AS group_employees"),
            expr("coalesce(sum(delivered), 0) AS group_delivered"),
        )
    )
    return territories.join(group_totals, "group_code").select(
        "territory_code", *group_totals.columns
    )


def _count_orders_by_employee(orders: DataFrame) -> DataFrame:
    return aggregate_counts(with_view_columns(orders), "employee_code")


def _get_employee_territories(star: StarSchema) -> DataFrame:
    assignments = join_assigned_territories(star.assignments, star.territories)
    return assignments.select("employee_code", "territory_code").distinct()
