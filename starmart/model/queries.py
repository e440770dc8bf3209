"""Queries that build the star schema tables from a directory of landed sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.model.calendar import build_calendar
from starmart.model.star import StarSchema
from starmart.operators.columns import union_all

# (first day, last day) of each planning calendar. A bound of None is derived from the orders.
CALENDAR_VARIANTS = {
    "start": (date(2022, 1, 1), None),
    "end": (None, date(2026, 12, 31)),
    "both": (date(2021, 1, 1), date(2023, 12, 31)),
}


def union_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all order rows from both sources in a common schema, tagged with their source."""
    return StarSchema.from_folder(spark, source_dir).union_orders


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the earliest and latest dates across all order rows."""
    return StarSchema.from_folder(spark, source_dir).date_bounds


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date dimension, with one row for every day in the date range of both sources."""
    return StarSchema.from_folder(spark, source_dir).dim_date


def dim_date_override(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the planning calendars, each with one or both date bounds overridden."""
    bounds = date_bounds(spark, source_dir)
    return union_all(
        build_calendar(bounds, first_day, last_day).selectExpr(
            f"'{variant}' AS variant", "*"
        )
        for variant, (first_day, last_day) in CALENDAR_VARIANTS.items()
    )


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per customer code, with surrogate keys assigned in source order."""
    return StarSchema.from_folder(spark, source_dir).dim_customer


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per employee ID, with surrogate keys assigned in source order."""
    return StarSchema.from_folder(spark, source_dir).dim_employee


def dim_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order ID, preferring database rows over spreadsheet rows."""
    return StarSchema.from_folder(spark, source_dir).dim_order


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per sales region, with surrogate keys assigned in region ID order."""
    return StarSchema.from_folder(spark, source_dir).dim_region


def dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per sales territory, with a foreign key to its region."""
    return StarSchema.from_folder(spark, source_dir).dim_territory


def employee_territory_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bridge table linking employees to territories by surrogate key."""
    return StarSchema.from_folder(spark, source_dir).employee_territory_bridge


def fact_orders_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order and employee territory assignment."""
    return StarSchema.from_folder(spark, source_dir).fact_orders_staged


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order, with its delivery measures and warehouse keys."""
    return StarSchema.from_folder(spark, source_dir).fact_orders


def order_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order with date, customer, employee, territory and region attributes."""
    return StarSchema.from_folder(spark, source_dir).order_view
