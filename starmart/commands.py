"""Handlers for the CLI subcommands."""

import json
import logging
from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import QUERIES
from starmart.model.star import StarSchema
from starmart.model.view import build_order_view, order_view
from starmart.operators.columns import create_small_df
from starmart.plans.dashboard import refresh_dashboard
from starmart.plans.etl import run_etl
from starmart.plans.extract import extract_sources, land
from starmart.plans.follow import merge_incremental_extracts
from starmart.plans.transform import (
    describe_staged,
    build_spot_check_reports,
    stage_star_schema,
)
from starmart.quality.checks import check_model, enforce_checks
from starmart.quality.profile import table_inventory
from starmart.quality.reconcile import report_differences
from starmart.reports.selection import Selection
from starmart.sources.csv_files import write_csv
from starmart.sources.database import Database
from starmart.sources.landed import LandedTables, Tables
from starmart.sources.operational import read_operational_tables
from starmart.sources.schemas import WORKBOOK_FILES
from starmart.sources.workbooks import read_drop_folders, stream_drop_folders
from starmart.storage.location import Location
from starmart.storage.scratch import new_scratch_folder
from starmart.storage.versions import VersionedFolder
from starmart.streaming.country_stats import CountryStatsStream
from starmart.streaming.monthly_delivery import MonthlyDeliveryStream
from starmart.streaming.order_load import OrderLoadStream
from starmart.streaming.workbook_intake import WorkbookIntakeStream
from starmart.warehouse.audit import check_constraints
from starmart.warehouse.publish import publish_tables, read_star
from starmart.warehouse.store import Warehouse
from starmart.warehouse.sync import sync_warehouse

log = logging.getLogger(__name__)

# Streaming job name -> (source table, factory that takes the output folder and the star schema).
STREAMS = {
    "order-load": (
        "db_order_updates",
        lambda folder, star: OrderLoadStream(Warehouse(folder), star.assignments),
    ),
    "monthly-delivery": (
        "db_order_updates",
        lambda folder, star: MonthlyDeliveryStream(folder),
    ),
    "country-stats": (
        "db_orders",
        lambda folder, star: CountryStatsStream(folder, star.customers),
    ),
    "workbook-intake": (
        "workbook_files",
        lambda folder, star: WorkbookIntakeStream(folder),
    ),
}


def extract(spark: SparkSession, options: Namespace) -> None:
    """Extract the database tables and workbooks to the landing area and reconcile them."""
    tables = _get_db_tables(spark, options)
    files_df = _get_workbook_files(spark, options, tables)
    report_differences(
        extract_sources(tables, files_df, _get_versioned_output(spark, options))
    )


def stage(spark: SparkSession, options: Namespace) -> None:
    """Stage and validate the star schema without loading it into the warehouse."""
    sources = LandedTables(spark, options.source)
    star = StarSchema(spark, sources, options.first_day, options.last_day)
    staged = stage_star_schema(star, _get_versioned_output(spark, options))
    for report in (
        describe_staged(staged),
        *build_spot_check_reports(staged["dim_order"]).values(),
    ):
        report.show(truncate=False)
    enforce_checks(check_model(staged, star.union_orders))


def etl(spark: SparkSession, options: Namespace) -> None:
    """Run the full ETL pipeline, from both sources to a validated and loaded warehouse."""
    tables = _get_db_tables(spark, options)
    if options.jdbc_url:
        tables = land(tables, VersionedFolder(new_scratch_folder(spark, "landing")))
    has_files = options.workbooks or "workbook_files" in tables
    use_landed = options.landed_sheets or ("xl_orders" in tables and not has_files)
    run_etl(
        tables,
        _warehouse(spark, options),
        workbook_files=(
            None if use_landed else _get_workbook_files(spark, options, tables)
        ),
        run_checks=not options.skip_checks,
        first_day=options.first_day,
        last_day=options.last_day,
    )


def sync(spark: SparkSession, options: Namespace) -> None:
    """Apply incremental extracts to the warehouse's customers, orders and facts."""
    sync_warehouse(
        _warehouse(spark, options), StarSchema.from_folder(spark, options.source)
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge incremental extracts into copies of the orders, customers and monthly counts."""
    merge_incremental_extracts(
        StarSchema.from_folder(spark, options.source), Location(spark, options.output)
    )


def audit(spark: SparkSession, options: Namespace) -> None:
    """List the warehouse tables and validate all their constraints."""
    tables = _warehouse(spark, options).snapshot(provisional_keys=True)
    table_inventory(tables).show(truncate=False)
    name_expr = "concat(table_name, ' ', kind) AS check_name"
    enforce_checks(
        check_constraints(tables).selectExpr(
            name_expr, "violations AS observed", "passed"
        )
    )


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write every report for all orders and, if a filter is set, for the filtered orders."""
    selections = {"all": Selection()}
    if _build_selection(options).is_set():
        selections["selected"] = _build_selection(options)
    refresh_dashboard(
        _load_order_view(spark, options),
        selections,
        _get_versioned_output(spark, options),
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Write the selected orders as CSV files."""
    write_csv(
        _build_selection(options).apply(_load_order_view(spark, options)),
        options.output,
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Copy the warehouse's new rows to a relational database."""
    warehouse = _warehouse(spark, options)
    publish_tables(_get_database(spark, options), warehouse.loaded_tables())
    if (pending_df := warehouse.waiting_orders()) is not None and (
        n_pending := pending_df.count()
    ):
        log.warning(
            "%d streamed orders wait for a load to give them their keys", n_pending
        )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query over the warehouse tables."""
    _write_or_show(_warehouse(spark, options).sql(options.statement), options)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run or resume a streaming job.

    For order-load, the output is a loaded warehouse. For workbook-intake, the source may also be
    a directory of drop folders.
    """
    sources = LandedTables(spark, options.source)
    table, job_factory = STREAMS[options.job]
    job = job_factory(Location(spark, options.output), StarSchema(spark, sources))
    if table == "workbook_files" and table not in sources:
        stream_df = stream_drop_folders(spark, options.source, options.files_per_batch)
    else:
        stream_df = sources.stream(table, options.files_per_batch)
    job.start(stream_df, options.interval).awaitTermination()


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against the landed sources."""
    _write_or_show(QUERIES[options.name](spark, options.source), options)


def _get_database(spark: SparkSession, options: Namespace) -> Database:
    settings = (
        json.loads(Path(options.jdbc_options).read_text())
        if options.jdbc_options
        else {}
    )
    return Database(
        spark, options.jdbc_url, settings, options.connections, options.connections
    )


def _get_db_tables(spark: SparkSession, options: Namespace) -> Tables:
    if options.jdbc_url:
        return read_operational_tables(_get_database(spark, options))
    return LandedTables(spark, options.source)


def _get_workbook_files(
    spark: SparkSession, options: Namespace, tables: Tables
) -> DataFrame:
    if options.workbooks:
        return read_drop_folders(spark, options.workbooks)
    if "workbook_files" in tables:
        return tables["workbook_files"]
    log.warning("no workbooks were given, so only the database is read")
    return create_small_df(spark, WORKBOOK_FILES)


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(Location(spark, options.warehouse))


def _load_order_view(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.jdbc_url:
        return build_order_view(read_star(_get_database(spark, options)))
    return order_view(_warehouse(spark, options).snapshot())


def _build_selection(options: Namespace) -> Selection:
    return Selection(options.year, options.employee, options.region, options.territory)


def _get_versioned_output(spark: SparkSession, options: Namespace) -> VersionedFolder:
    return VersionedFolder(Location(spark, options.output))


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
