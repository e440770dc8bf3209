"""Workbook ingestion queries over the `workbook_files` table in a folder of landed sources."""

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import workbooks
from starmart.sources.landed import LandedTables
from starmart.storage.scratch import new_persistent_folder, materialize


def ingest_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the status (ok, missing or unreadable) of each workbook in each drop folder.

    The persisted report also includes the error message for each unreadable file.
    """
    files = LandedTables(spark, source_dir)["workbook_files"]
    status = workbooks.get_workbook_status(files, workbooks.decode_workbooks(files))
    materialized_status = materialize(status, "workbook-status")
    workbooks.report_skipped(
        workbooks.get_skipped_workbooks(materialized_status),
        new_persistent_folder(spark, "skipped"),
    )
    return materialized_status.drop("error")


def ingest_workbook_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return typed rows from all order workbooks."""
    return _ingest(spark, source_dir, "orders")


def ingest_workbook_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return typed rows from all customer workbooks."""
    return _ingest(spark, source_dir, "customers")


def ingest_workbook_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return typed rows from all employee workbooks."""
    return _ingest(spark, source_dir, "employees")


def _ingest(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    files = LandedTables(spark, source_dir)["workbook_files"]
    decoded = materialize(workbooks.decode_workbooks(files, [table]), "workbook-cells")
    unreadable = workbooks.get_unreadable_workbooks(decoded)
    workbooks.report_skipped(unreadable, new_persistent_folder(spark, "skipped"))
    return workbooks.parse_workbook_rows(decoded, table)
