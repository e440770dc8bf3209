"""Analytics queries that run against a directory of landed source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import activity, firms, forecast, risk, sales_force, shipping
from starmart.functions.dates import month_start
from starmart.model.star import StarSchema
from starmart.reports.counts import (
    get_customer_attributes,
    get_employee_attributes,
    aggregate_with_attributes,
)
from starmart.sources.landed import LandedTables

# Models are trained on orders before this date and evaluated on orders on or after it.
HOLDOUT_START = date(2024, 1, 1)


def daily_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of undelivered orders for each day in the date dimension."""
    star = StarSchema.from_folder(spark, source_dir)
    return shipping.daily_backlog(star.orders, star.dim_date)


def on_time_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly counts of orders shipped by their required date, and average days to ship."""
    return shipping.on_time_shipping(StarSchema.from_folder(spark, source_dir).orders)


def approx_ship_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 shipping delays per customer country."""
    star = StarSchema.from_folder(spark, source_dir)
    return shipping.ship_delay_quantiles(star.orders, get_customer_attributes(star))


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct customers with orders per month, per year and overall."""
    return activity.estimate_active_customers(
        StarSchema.from_folder(spark, source_dir).orders
    )


def approx_heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer codes that account for at least 0.5% of delivered orders."""
    return activity.find_heavy_hitter_customers(
        StarSchema.from_folder(spark, source_dir).orders
    )


def team_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up orders and deliveries through the management hierarchy, to any depth."""
    star = StarSchema.from_folder(spark, source_dir)
    return sales_force.team_deliveries(star.sources["db_employees"], star.orders)


def territory_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each territory's credited orders and the total orders of its assigned employees."""
    return sales_force.territory_coverage(StarSchema.from_folder(spark, source_dir))


def territory_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group territories that share employees and total their deliveries without double counting."""
    return sales_force.territory_groups(StarSchema.from_folder(spark, source_dir))


def match_customers_across_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each sheet customer to database customers on company and city."""
    return firms.match_across_sources(
        StarSchema.from_folder(spark, source_dir).customers
    )


def link_similar_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each customer to a firm, tolerating typos, legal form changes and relocations."""
    return firms.link_similar_customers(
        StarSchema.from_folder(spark, source_dir).customers
    )


def top_firms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten firms by delivered orders, summed across each firm's customer codes."""
    star = StarSchema.from_folder(spark, source_dir)
    return firms.top_firms(star.orders, firms.link_similar_customers(star.customers))


def undelivered_risk(
    spark: SparkSession, source_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the non-delivery risk of each database order placed on or after `cutoff`."""
    return risk.undelivered_risk(LandedTables(spark, source_dir)["db_orders"], cutoff)


def forecast_monthly_orders(
    spark: SparkSession, source_dir: str, first_month: date = HOLDOUT_START
) -> DataFrame:
    """Return forecast and actual orders per region for twelve months starting at `first_month`."""
    star = StarSchema.from_folder(spark, source_dir)
    orders = star.orders.withColumn("month_start", month_start(star.orders.order_date))
    counts = aggregate_with_attributes(
        orders, get_employee_attributes(star), "employee_code", "month_start"
    )
    return forecast.forecast_monthly_orders(counts, first_month)
