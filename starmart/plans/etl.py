"""End-to-end ETL job, from both sources to a validated star schema in the warehouse."""

from collections import ChainMap
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starmart.model.facts import build_employee_assignments
from starmart.model.star import StarSchema
from starmart.model.tables import TABLES
from starmart.operators.columns import create_small_df, union_all
from starmart.operators.lookup import join_dimensions
from starmart.plans.extract import extract_workbooks
from starmart.plans.run_report import RunReport, get_report_location
from starmart.plans.transform import build_spot_check_reports
from starmart.quality import checks
from starmart.quality.reconcile import report_differences
from starmart.session import run_concurrently
from starmart.sources.landed import Tables
from starmart.storage.scratch import new_scratch_folder
from starmart.storage.versions import VersionedFolder
from starmart.warehouse.batch import Batch
from starmart.warehouse.load import LoadReport, audit_load, commit_load, stage_load
from starmart.warehouse.store import Warehouse


def run_etl(
    sources: Tables,
    warehouse: Warehouse,
    workbook_files: DataFrame | None = None,
    run_checks: bool = True,
    first_day: date | None = None,
    last_day: date | None = None,
) -> LoadReport:
    """Ingest the workbooks, reconcile the sources, validate the model and load new rows.

    Worksheet rows come from `workbook_files` if given, otherwise from the `xl_` tables in
    `sources`. A failed check raises `ChecksFailed` and a constraint violation raises
    `LoadRejected`; both leave the tables unchanged. The load is idempotent: rerunning with the
    same sources changes no table. Every run, failed or not, writes a `RunReport` to the warehouse.
    """
    spark, landed = warehouse.spark, {}
    if workbook_files is not None:
        landing = VersionedFolder(new_scratch_folder(spark, "sheets"))
        landed = landing.replace(extract_workbooks(workbook_files))
    sources, report = ChainMap(landed, sources), RunReport(
        landed.get("workbook_status")
    )
    star = StarSchema(spark, sources, first_day, last_day)
    batch, _ = run_concurrently(
        spark,
        lambda: stage_load(warehouse, star),
        lambda: report.add_differences(report_differences(sources)),
    )
    validation_jobs = (
        [partial(_run_quality_checks, batch, star, report)] if run_checks else []
    )
    validation_jobs.append(partial(audit_load, batch))
    validation_jobs.append(
        lambda: report.add_spot_checks(
            build_spot_check_reports(batch.grown("dim_order"))
        )
    )

    inserted = dict.fromkeys(TABLES, 0)
    try:
        run_concurrently(spark, *validation_jobs)
        load_report = commit_load(batch, audit=False)
        inserted = load_report.inserted
        return load_report
    finally:
        report.add_counts("inserted", inserted)
        report.store(get_report_location(warehouse, batch.run))


def get_facts_with_natural_keys(warehouse: Warehouse) -> DataFrame:
    """Return the stored facts with surrogate keys resolved to natural keys, for manual review."""
    tables = warehouse.snapshot()
    dimension_columns = {
        "dim_region": ("region_key", "region_code"),
        "dim_territory": ("territory_key", "territory_code"),
        "dim_employee": ("employee_key", "employee_code"),
        "dim_customer": ("customer_key", "customer_code", "company"),
    }
    dimensions = {
        columns[0]: tables[name].selectExpr(*columns)
        for name, columns in dimension_columns.items()
    }
    return join_dimensions(tables["fact_orders"], dimensions, ["order_id"]).selectExpr(
        "order_id",
        "fact_key",
        "date_key",
        "orders_delivered",
        "customer_code",
        "company",
        "employee_code",
        "territory_code",
        "region_code",
    )


def _run_quality_checks(batch: Batch, star: StarSchema, report: RunReport) -> None:
    """Run data quality checks on the staged tables, so nothing is built or joined twice."""
    tables = batch.grown_tables()
    assignments = build_employee_assignments(
        tables["dim_employee"], star.assignments, star.territories
    )
    results = union_all(
        [
            checks.check_date_coverage(tables["dim_date"], star.union_orders),
            checks.check_dimensions(tables),
            checks.check_keyed_facts(
                tables["fact_orders"], tables["dim_order"], assignments
            ),
        ]
    )
    rows = results.collect()
    report.add_counts("check", {row.check_name: row.observed for row in rows})
    checks.enforce_checks(create_small_df(star.spark, dict(results.dtypes), rows))
