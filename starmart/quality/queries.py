"""Data quality reports computed from a folder of landed sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from starmart.functions.cells import parse_id, parse_timestamp
from starmart.model.calendar import build_calendar
from starmart.model.facts import build_staged_facts
from starmart.model.star import StarSchema
from starmart.model.territories import with_primary_territory, with_region
from starmart.model.view import (
    CUSTOMER_COLUMNS,
    DATE_COLUMNS,
    VIEW_COLUMNS,
    select_customer_attributes,
    select_employee_attributes,
)
from starmart.operators.columns import union_all
from starmart.operators.lookup import join_dimension
from starmart.quality import checks, reconcile, unmatched
from starmart.reports.counts import (
    with_view_columns,
    get_customer_attributes,
    aggregate_with_attributes,
)
from starmart.session import map_concurrently
from starmart.sources.landed import LandedTables
from starmart.sources.schemas import MODEL_SOURCES
from starmart.storage.scratch import materialize, new_scratch_folder
from starmart.storage.versions import VersionedFolder

# A shorter date range, checked alongside the full calendar to show how many orders it would exclude.
NARROWED_CALENDAR = (date(2021, 1, 1), date(2023, 12, 31))


def reconcile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in each source that are missing from the other, and log samples."""
    return reconcile.report_differences(LandedTables(spark, source_dir))


def reconcile_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return up to five unmatched rows per table and source, lowest keys first."""
    _, samples = reconcile.reconcile(LandedTables(spark, source_dir))
    return samples


def reconcile_missing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every key that exists in only one of the two sources."""
    return reconcile.find_missing_keys(LandedTables(spark, source_dir))


def run_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all ten checks on the staged model for both the default and narrowed calendars."""
    star = StarSchema.from_folder(spark, source_dir)
    table_names = "date_bounds", *checks.UNIQUE_KEYS
    staged = map_concurrently(
        spark, lambda name: materialize(getattr(star, name), name), table_names
    )
    staged["fact_orders_staged"] = build_staged_facts(
        staged, star.assignments, star.territories
    )
    calendars = {
        name: build_calendar(staged["date_bounds"], *bounds)
        for name, bounds in {"default": (), "narrowed": NARROWED_CALENDAR}.items()
    }
    coverage_results = (
        checks.check_date_coverage(dim_date, star.union_orders).withColumn(
            "calendar", lit(name)
        )
        for name, dim_date in calendars.items()
    )
    # The other checks do not depend on the calendar, so compute them once for both calendars.
    calendar_column = explode(lit(list(calendars))).alias("calendar")
    return union_all(
        [checks.check_tables(staged).select(calendar_column, "*"), *coverage_results]
    )


def missing_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return up to 200 orders whose customer, company or city is missing."""
    star = StarSchema.from_folder(spark, source_dir)
    orders = with_view_columns(star.orders)
    customers = select_customer_attributes(star.dim_customer)
    joined = join_dimension(
        orders, customers, "customer_code", ["order_id"], probe=star.union_orders
    )
    return unmatched.missing_customer_rows(joined)


def quarantine_unmatched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all orders whose customer, employee, territory, region or date is unresolved."""
    staging = VersionedFolder(new_scratch_folder(spark, "quarantine"))
    return unmatched.quarantine_orders(
        StarSchema.from_folder(spark, source_dir), staging
    )


def normalize_customer_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest matches for unknown customer codes, ignoring case, padding and invisible characters."""
    star = StarSchema.from_folder(spark, source_dir)
    return unmatched.suggest_customer_codes(star.orders, star.customers)


def dropped_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sheet order rows dropped by deduplication and how they differ from the retained row."""
    star = StarSchema.from_folder(spark, source_dir)
    return unmatched.find_dropped_order_rows(star.sheet_orders, star.orders)
