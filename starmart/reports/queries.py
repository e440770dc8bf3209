"""Delivery reports computed directly from a folder of landed sources.

Each query returns the same result as its report on the full order view, but reads only the sources
it needs, assigns no surrogate keys, and aggregates or limits the orders before joining.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.model.facts import join_customers_and_employees
from starmart.model.star import StarSchema
from starmart.model.territories import with_primary_territory
from starmart.model.view import select_employee_attributes
from starmart.operators.columns import union_all
from starmart.operators.lookup import join_dimension
from starmart.reports import kpis, listings, rankings, trends
from starmart.reports.counts import (
    with_view_columns,
    get_customer_attributes,
    get_employee_attributes,
    aggregate_counts,
    aggregate_with_attributes,
)
from starmart.reports.saved_selections import COMPARED_SELECTIONS, CORE_TEAM
from starmart.storage.scratch import materialize, new_scratch_folder


def delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total, delivered and undelivered order counts and percentages."""
    return kpis.delivery_kpis(_orders(spark, source_dir))


def yearly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the delivery KPIs per year."""
    return kpis.yearly_stats(_orders(spark, source_dir))


def delivery_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order counts for every combination of the four filter fields."""
    return kpis.delivery_cube(_count_by_employee(spark, source_dir, "year"))


def monthly_delivered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly trend of delivered orders."""
    return trends.monthly_delivered(_orders(spark, source_dir))


def monthly_delivery_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly trend of delivered and undelivered orders."""
    return trends.monthly_delivery_split(_orders(spark, source_dir))


def monthly_delivered_labeled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count delivered orders per month, sorted by month of year and then by year."""
    return trends.monthly_delivered_labeled(_orders(spark, source_dir))


def month_year_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count delivered and total orders for the first six month labels."""
    return trends.month_year_summary(_orders(spark, source_dir))


def weekend_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count delivered orders placed on weekends and on weekdays."""
    return trends.weekend_split(_orders(spark, source_dir))


def weekday_month_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count delivered orders by weekday and month."""
    return trends.weekday_month_heatmap(_orders(spark, source_dir))


def deliveries_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank sales regions by delivered orders."""
    return rankings.deliveries_by_region(_count_by_employee(spark, source_dir))


def deliveries_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank sales territories by delivered orders."""
    star = StarSchema.from_folder(spark, source_dir)
    employees = with_primary_territory(
        star.employees, star.assignments, star.territories
    )
    counts = aggregate_with_attributes(star.orders, employees, "employee_code")
    return rankings.deliveries_by_territory(counts)


def deliveries_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank customer countries by delivered orders, for the map chart."""
    return rankings.deliveries_by_country(_count_by_customer(spark, source_dir))


def country_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order counts and the delivery rate per customer country."""
    return rankings.country_stats(_count_by_customer(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten company names with the most delivered orders."""
    return rankings.top_customers(_count_by_customer(spark, source_dir))


def top_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten employee names with the most delivered orders."""
    star = StarSchema.from_folder(spark, source_dir)
    counts = aggregate_with_attributes(
        star.orders, select_employee_attributes(star.employees), "employee_code"
    )
    return rankings.top_employees(counts)


def top_customer_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten customer codes by delivered orders, including unmatched codes."""
    return rankings.top_by(_orders(spark, source_dir), "customer_code")


def top_employee_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten employee codes by delivered orders, including unmatched codes."""
    return rankings.top_by(_orders(spark, source_dir), "employee_code")


def top_customers_by_year_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten company names by delivered orders for each year and region."""
    star = StarSchema.from_folder(spark, source_dir)
    orders = with_view_columns(star.orders)
    employees = materialize(get_employee_attributes(star), "employees")
    orders_with_region = join_dimension(
        orders, employees, "employee_code", ["order_id"], probe=star.union_orders
    )
    counts = aggregate_counts(
        orders_with_region, "year", "region_name", "customer_code"
    )
    enriched = counts.join(get_customer_attributes(star), "customer_code")
    return rankings.top_customers_by_year_region(enriched)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the available values for each filter."""
    counts = (
        _count_by_employee(spark, source_dir, "year"),
        _count_by_customer(spark, source_dir),
    )
    return listings.rank_filter_options(union_all(map(listings.field_values, counts)))


def latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 200 most recently placed orders."""
    star = StarSchema.from_folder(spark, source_dir)
    recent_orders = listings.select_most_recent(with_view_columns(star.orders))
    enriched = recent_orders.join(
        get_customer_attributes(star), "customer_code", "left"
    )
    return listings.latest_orders(
        enriched.join(get_employee_attributes(star), "employee_code", "left")
    )


def order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the complete order listing, newest first."""
    star = StarSchema.from_folder(spark, source_dir)
    orders = with_view_columns(star.orders)
    return listings.order_details(_with_attributes(star, orders), unjoined=orders)


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_view_columns(StarSchema.from_folder(spark, source_dir).orders)


def _count_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema.from_folder(spark, source_dir)
    return aggregate_with_attributes(
        star.orders, get_customer_attributes(star), "customer_code"
    )


def _count_by_employee(
    spark: SparkSession, source_dir: str, *group_by: str
) -> DataFrame:
    star = StarSchema.from_folder(spark, source_dir)
    return aggregate_with_attributes(
        star.orders, get_employee_attributes(star), "employee_code", *group_by
    )


def _with_attributes(star: StarSchema, orders: DataFrame) -> DataFrame:
    employees = materialize(get_employee_attributes(star), "employees")
    return join_customers_and_employees(
        orders, get_customer_attributes(star), employees, probe=star.union_orders
    )
