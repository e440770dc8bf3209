"""Batch job entry points that read a folder of landed sources and write to new scratch storage."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.model.star import StarSchema
from starmart.plans import dashboard, etl, transform
from starmart.plans.run_report import get_report_location
from starmart.quality.checks import ChecksFailed
from starmart.quality.reconcile import count_differences
from starmart.reports.saved_selections import DASHBOARD_SELECTIONS
from starmart.sources.landed import LandedTables
from starmart.sources.schemas import MODEL_SOURCES
from starmart.storage.scratch import new_scratch_folder
from starmart.storage.versions import VersionedFolder
from starmart.warehouse.load import LoadRejected
from starmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def run_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full ETL on the raw workbooks and return the stored facts (empty if it failed)."""
    return etl.get_facts_with_natural_keys(_build_warehouse(spark, source_dir))


def etl_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full ETL and return its run report without the workbook `error` column."""
    return (
        get_report_location(_build_warehouse(spark, source_dir), run=1)
        .read()
        .drop("error")
    )


def build_star_schema(
    spark: SparkSession,
    source_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write the staged star schema and return statistics for each of its seven tables."""
    star = StarSchema(spark, LandedTables(spark, source_dir), first_day, last_day)
    staging = VersionedFolder(new_scratch_folder(spark, "staging"))
    return transform.describe_staged(transform.stage_star_schema(star, staging))


def _build_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    sources = LandedTables(spark, source_dir)
    warehouse = Warehouse(new_scratch_folder(spark, "warehouse"))
    try:
        etl.run_etl(sources, warehouse, sources["workbook_files"])
    except (ChecksFailed, LoadRejected) as exc:
        log.error("the run failed: %s", exc)
    return warehouse
