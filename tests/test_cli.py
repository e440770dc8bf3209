"""End-to-end tests that run the batch jobs through the CLI."""

import csv
import logging
import os
import shutil

import pyarrow.parquet as pq
import pytest

from starmart.cli import main
from starmart.model.star import StarSchema
from starmart.plans import dashboard
from starmart.plans.run_report import get_report_location
from starmart.storage.location import Location
from starmart.storage.versions import VersionedFolder
from starmart.streaming.country_stats import CountryStatsStream
from starmart.streaming.workbook_intake import WorkbookIntakeStream
from starmart.warehouse.merge import MONTHLY_SUMMARY_SCHEMA, MergedTable
from starmart.warehouse.store import Warehouse
from tests.support.frames import collect_multiset, rows_of
from tests.support.xlsx import build_workbook


def run(command, *words, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return main([command, *words, *flags])


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory):
    root = Location(spark, str(tmp_path_factory.mktemp("warehouse")))
    assert run("etl", source=small_dir, warehouse=root) == 0
    return root


def test_etl_rerun_from_landed_sheets_is_idempotent(small_dir, loaded, caplog):
    with caplog.at_level(logging.INFO, "starmart"):
        assert run("etl", "--landed-sheets", source=small_dir, warehouse=loaded) == 0
    assert "load 2 inserted 0 rows into fact_orders" in caplog.messages
    assert "3 of 4 orders are only in source db" in caplog.messages
    assert Warehouse(loaded).row_counts()["fact_orders"] == 6
    assert run("audit", warehouse=loaded) == 0


@pytest.mark.parametrize(
    ("words", "cause"),
    [((), "date_coverage (3)"), (("--skip-checks",), "foreign_key.date_key (3)")],
)
def test_failed_run_reports_failure_and_loads_no_rows(
    small_dir, folder, caplog, words, cause
):
    assert (
        run("etl", *words, source=small_dir, warehouse=folder, last_day="2024-01-31")
        == 1
    )
    assert cause in caplog.messages[-1]
    assert set(Warehouse(folder).row_counts().values()) == {0}
    report = get_report_location(Warehouse(folder), run=1).read()
    assert collect_multiset(report.filter("section = 'inserted'"), "n") == {(0,): 8}


def test_run_report_has_all_sections(loaded):
    report = get_report_location(Warehouse(loaded), run=1).read().drop("error")
    entries = {row[:2]: row[2:] for row in rows_of(report)}
    assert len(entries) == 6 + 10 + 5 + 3 + 2 + 8
    assert entries["only_in_xl", "orders"] == (2, None, None)
    assert entries["check", "unmapped_customer"] == (2, None, None)
    assert entries["check", "unmapped_territory"] == (2, None, None)
    assert entries["top_employee_codes", "EMP_1"] == (2, 2, 1)
    assert entries["month_year_summary", "02/2024"] == (3, 2, 2)
    assert entries["inserted", "fact_orders"] == (6, None, None)


def test_etl_assigns_positional_codes_to_customers_without_ids(
    awkward_dir, folder, tmp_path
):
    source = shutil.copytree(awkward_dir, tmp_path / "source")
    shutil.copy(source / "db_legacy_customers.parquet", source / "db_customers.parquet")
    sheet_customers = (
        pq.read_table(source / "xl_customers.parquet").drop_columns("id").slice(5)
    )
    pq.write_table(sheet_customers, source / "xl_customers.parquet")
    assert (
        run("etl", "--landed-sheets", source=source, warehouse=folder / "warehouse")
        == 0
    )
    customers = (
        Warehouse(folder / "warehouse").read("dim_customer").orderBy("customer_key")
    )
    rows = rows_of(customers, "customer_code", "company", "state_province")
    assert [row[0] for row in rows] == [
        *(f"SQL_{n}" for n in range(13)),
        "EX_0",
        "EX_1",
    ]
    assert (rows[0][1:], rows[12][1:]) == ((" ", "Older"), ("Older name", "Newer"))


def test_extract_replaces_previous_output_and_can_be_staged(
    small_dir, awkward_dir, folder
):
    for source_dir in (awkward_dir, small_dir):
        assert run("extract", source=source_dir, output=folder / "landing") == 0
    locations = {"source": folder / "landing", "output": folder / "staging"}
    assert run("stage", first_day="2023-12-31", **locations) == 0
    staging = VersionedFolder(folder / "staging")
    assert (
        staging.read("fact_orders_staged").count(),
        staging.read("dim_date").count(),
    ) == (8, 62)


def test_dashboard_writes_all_reports_and_replaces_previous_output(loaded, folder):
    output = VersionedFolder(folder)
    assert (
        run("dashboard", warehouse=loaded, output=folder, year=2024, region="West") == 0
    )
    for title in (*dashboard.AGGREGATE_REPORTS, *dashboard.LISTINGS):
        assert not output.read(f"selected/{title}").isEmpty()
    assert rows_of(output.read("selected/delivery_kpis")) == [(2, 1, 1, 50.0, 50.0)]
    assert output.read("missing_customer_rows").count() == 3

    assert run("dashboard", warehouse=loaded, output=folder) == 0
    assert "selected" not in output.current().names()
    assert output.read("all/order_details").count() == 6


def test_queries_print_or_write_results(small_dir, loaded, folder, capsys):
    assert run("sql", "SELECT max(region_name) FROM dim_region", warehouse=loaded) == 0
    assert "West" in capsys.readouterr().out
    assert run("query", "weekend_split", source=small_dir, output=folder / "split") == 0
    assert rows_of((folder / "split").read()) == [(2, 1)]


def test_stream_resumes_from_checkpoint(spark, small_dir, folder):
    for _ in range(2):
        assert run("stream", "country-stats", source=small_dir, output=folder) == 0
    job = CountryStatsStream(folder, StarSchema.from_folder(spark, small_dir).customers)
    assert dict(rows_of(job.result(), "country_region", "total_orders")) == {
        "France": 1,
        "USA": 1,
    }


def test_stream_ingests_workbooks_regardless_of_modification_time(
    spark, folder, tmp_path
):
    for name, order_id, modified_at in (("new", 1, None), ("copied late", 2, (0, 0))):
        file = tmp_path / "drop" / name / "orders.xlsx"
        file.parent.mkdir(parents=True)
        file.write_bytes(build_workbook([("Order ID",), (order_id,)]))
        os.utime(file, modified_at)
        assert (
            run(
                "stream",
                "workbook-intake",
                source=folder / "drop",
                output=folder / "job",
            )
            == 0
        )
    result = WorkbookIntakeStream(folder / "job").result()
    assert dict(rows_of(result, "order_id", "n_rows")) == {1: 1, 2: 1}


def test_merge_applies_late_shipment_and_is_idempotent(small_dir, folder, caplog):
    for changed_months in (3, 0):
        assert run("merge", source=small_dir, output=folder) == 0
        assert caplog.messages[-1] == f"{changed_months} months of the summary changed"
    summary_df = MergedTable(folder / "monthly_summary", MONTHLY_SUMMARY_SCHEMA).read()
    assert rows_of(summary_df, "delivered", "not_delivered") == [(2, 0), (2, 1), (0, 1)]
