"""Queries that run each streaming job over all available data in a folder of landed sources."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model.star import StarSchema
from starmart.model.tables import FACT_ORDERS
from starmart.sources.landed import LandedTables
from starmart.storage.scratch import new_scratch_folder
from starmart.streaming.country_stats import CountryStatsStream
from starmart.streaming.monthly_delivery import MonthlyDeliveryStream
from starmart.streaming.order_load import OrderLoadStream
from starmart.streaming.workbook_intake import WorkbookIntakeStream
from starmart.warehouse.load import load_warehouse, try_load
from starmart.warehouse.store import Warehouse


def stream_order_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a warehouse, stream order updates into it and return the new fact rows."""
    sources = LandedTables(spark, source_dir)
    warehouse = Warehouse(new_scratch_folder(spark, "warehouse"))
    star = StarSchema(spark, sources)
    load_warehouse(warehouse, star, audit=False)
    job = OrderLoadStream(warehouse, star.assignments)
    return job.catch_up(sources.stream("db_order_updates"))


def stream_monthly_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count delivered and undelivered orders per month from the stream of order updates."""
    job = MonthlyDeliveryStream(new_scratch_folder(spark, "monthly-delivery"))
    return job.catch_up(LandedTables(spark, source_dir).stream("db_order_updates"))


def stream_country_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the delivery rate per customer country from the stream of database orders."""
    sources = LandedTables(spark, source_dir)
    customers = StarSchema(spark, sources).customers
    job = CountryStatsStream(new_scratch_folder(spark, "country-stats"), customers)
    return job.catch_up(sources.stream("db_orders"))


def stream_workbook_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the stream of workbook files and return one row per order."""
    job = WorkbookIntakeStream(new_scratch_folder(spark, "workbook-intake"))
    return job.catch_up(LandedTables(spark, source_dir).stream("workbook_files"))
