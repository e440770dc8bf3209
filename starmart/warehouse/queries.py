"""Warehouse jobs that read a folder of landed sources and write to fresh scratch storage.

They preview a load or merge of these sources without modifying a real warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starmart.functions.measures import delivery_flags
from starmart.model import history, view
from starmart.model.customers import CUSTOMER_SORT_COLUMNS, standardize_db_customers
from starmart.model.star import StarSchema
from starmart.model.tables import DIM_CUSTOMER, DIM_ORDER, FACT_ORDERS, TABLES
from starmart.operators.columns import create_small_df
from starmart.operators.lookup import join_dimension
from starmart.reports.counts import with_view_columns
from starmart.reports.trends import monthly_delivery_split
from starmart.sources.landed import LandedTables
from starmart.storage.scratch import materialize, new_scratch_folder
from starmart.storage.versions import VersionedFolder
from starmart.warehouse import load, merge, sync
from starmart.warehouse.store import Warehouse

# A calendar that ends on this date does not cover the orders in later extracts.
CLOSED_CALENDAR_END = date(2024, 12, 31)

_LEGACY_CUSTOMERS_TABLE = "db_legacy_customers"
_STAR_QUERY_TABLES = (
    "dim_date",
    "dim_region",
    "dim_territory",
    "dim_customer",
    "dim_employee",
    "fact_orders",
)


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load an empty warehouse twice and return each run's row counts by table."""
    warehouse = _create_scratch_warehouse(spark)
    star = StarSchema.from_folder(spark, source_dir)
    first_load = load.try_load(warehouse, star)
    second_load = load.try_load(warehouse, star)
    return _build_table_counts(
        spark,
        rows_offered=first_load.offered,
        rows_inserted=first_load.inserted,
        rows_inserted_again=second_load.inserted,
        rows_stored=warehouse.row_counts(),
    )


def load_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customers, then insert those that appear only in later extracts."""
    warehouse = _create_scratch_warehouse(spark)
    star = StarSchema.from_folder(spark, source_dir)
    load.load_dimension(
        warehouse, DIM_CUSTOMER, star.customers, CUSTOMER_SORT_COLUMNS, audit=False
    )
    extracts = standardize_db_customers(
        star.sources["db_customer_updates"], "extracted_at"
    )
    oldest_first = ("extracted_at", "customer_code")
    second_load = load.load_dimension(
        warehouse, DIM_CUSTOMER, extracts, oldest_first, audit=False
    )
    first_seen = extracts.groupBy("customer_code").agg(
        expr("min(extracted_at) AS seen_at")
    )
    first_extracted_at = (
        f"IF(load_run = {second_load.run}, seen_at, NULL) AS first_extracted_at"
    )
    return (
        warehouse.read(DIM_CUSTOMER.name, with_load_run=True)
        .join(first_seen, "customer_code", "left")
        .selectExpr(*DIM_CUSTOMER.columns, first_extracted_at)
    )


def sync_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a warehouse, merge in the later extracts and return each fact with its outcome."""
    warehouse = _create_scratch_warehouse(spark)
    star = StarSchema.from_folder(spark, source_dir)
    report = load.try_load(warehouse, star)
    if not report.violations:
        report = sync.sync_warehouse(warehouse, star)
    facts = warehouse.read_outcomes(FACT_ORDERS.name, report.run)
    companies = warehouse.snapshot()[DIM_CUSTOMER.name].select(
        "customer_key", "company"
    )
    enriched = join_dimension(facts, companies, "customer_key", ["order_id"])
    return enriched.selectExpr(*FACT_ORDERS.columns, "company", "outcome")


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a warehouse and join its stored facts to their five dimensions."""
    warehouse = _create_scratch_warehouse(spark)
    load.load_warehouse(
        warehouse, StarSchema.from_folder(spark, source_dir), audit=False
    )
    return view.star_join(warehouse.snapshot())


def upsert_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order dimension and upsert the later extracts into it."""
    star = StarSchema.from_folder(spark, source_dir)
    orders = merge.MergedTable(new_scratch_folder(spark, "orders"), DIM_ORDER.schema)
    orders.store(star.dim_order)
    merged = merge.upsert_orders(orders, star.sources["db_order_updates"])
    delivered, _ = delivery_flags(merged.shipped_date)
    flagged = merged.withColumn("orders_delivered", delivered)
    return flagged.selectExpr(*DIM_ORDER.columns, "orders_delivered", "outcome")


def upsert_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer dimension and upsert the later extracts into it."""
    star = StarSchema.from_folder(spark, source_dir)
    customers = merge.MergedTable(
        new_scratch_folder(spark, "customers"), DIM_CUSTOMER.schema
    )
    customers.store(star.dim_customer)
    return merge.upsert_customers(customers, star.sources["db_customer_updates"])


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(new_scratch_folder(spark, "warehouse"))


def _build_table_counts(spark: SparkSession, **counts: dict[str, int]) -> DataFrame:
    schema = {"table_name": "string", **dict.fromkeys(counts, "bigint")}
    rows = (
        (name, *(column.get(name, 0) for column in counts.values())) for name in TABLES
    )
    return create_small_df(spark, schema, rows)
