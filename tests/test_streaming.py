"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starmart.model.star import StarSchema
from starmart.model.view import order_view
from starmart.operators.pruning import KeySet
from starmart.sources.landed import LandedTables
from starmart.sources.queries import ingest_workbook_orders, ingest_workbooks
from starmart.storage.versions import VersionedFolder
from starmart.streaming.country_stats import CountryStatsStream
from starmart.streaming.monthly_delivery import MonthlyDeliveryStream
from starmart.streaming.order_load import OrderLoadStream
from starmart.streaming.state import StateTable
from starmart.streaming.workbook_intake import WorkbookIntakeStream
from starmart.warehouse.load import load_warehouse
from starmart.warehouse.store import Warehouse
from tests.support.frames import assert_equals_sql, collect_multiset, make_df, rows_of
from tests.support.plain_sql import ReferenceSql
from tests.support.sources import make_extract_rows

SQL = ReferenceSql()


def run_with_injected_failure(spark, job_factory, source_dir, table, input_dir):
    """Stream a table in random row order, crashing and restarting after the second batch is written."""
    arrow_table = pq.read_table(f"{source_dir}/{table}.parquet")
    shuffled_indices = random.Random(4).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True)

    def write_and_stream(*parts):
        for part in parts:
            pq.write_table(
                arrow_table.take(shuffled_indices[part::4]),
                table_dir / f"{part}.parquet",
            )
        return LandedTables(spark, str(input_dir)).stream(table, files_per_batch=1)

    failing_job = job_factory()
    original_apply = failing_job.apply

    def apply_and_crash(batch, batch_id):
        original_apply(batch, batch_id)
        if batch_id == 1:
            raise OSError("power cut")

    failing_job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up(write_and_stream(0, 1, 2))
    job_factory().catch_up(write_and_stream())
    return job_factory().catch_up(write_and_stream(3))


@pytest.fixture(params=["generated", "awkward"])
def source_dir(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.01")


def test_monthly_delivery(spark, source_dir, folder, tmp_path):
    job_factory = partial(MonthlyDeliveryStream, folder / "job")
    result = run_with_injected_failure(
        spark, job_factory, source_dir, "db_order_updates", tmp_path / "inbox"
    )
    assert_equals_sql(result, SQL.statement("stream_monthly_delivery"), source_dir)


def test_country_stats(spark, source_dir, folder, tmp_path):
    customers = StarSchema.from_folder(spark, source_dir).customers
    job_factory = partial(CountryStatsStream, folder / "job", customers)
    result = run_with_injected_failure(
        spark, job_factory, source_dir, "db_orders", tmp_path / "inbox"
    )
    assert_equals_sql(result, SQL.statement("stream_country_stats"), source_dir)


def test_order_load(spark, source_dir, folder, tmp_path):
    warehouse = Warehouse(folder / "warehouse")
    star = StarSchema.from_folder(spark, source_dir)
    load_warehouse(warehouse, star, audit=False)
    job_factory = partial(OrderLoadStream, warehouse, star.assignments)
    result = run_with_injected_failure(
        spark, job_factory, source_dir, "db_order_updates", tmp_path / "inbox"
    )
    assert_equals_sql(result, SQL.statement("stream_order_load"), source_dir)


def test_workbook_intake(spark, data_dir, folder, tmp_path):
    source_dir = str(data_dir / "sf0.1")
    job_factory = partial(WorkbookIntakeStream, folder / "job")
    result = run_with_injected_failure(
        spark, job_factory, source_dir, "workbook_files", tmp_path / "inbox"
    )

    rows = (
        ingest_workbook_orders(spark, source_dir)
        .filter("order_id IS NOT NULL")
        .collect()
    )
    counts_by_id = Counter(row.order_id for row in rows)
    first_row_by_id = {
        row.order_id: row for row in sorted(rows, key=lambda row: row[:2], reverse=True)
    }
    expected = [
        (*row[2:], *row[:2], counts_by_id[order_id])
        for order_id, row in first_row_by_id.items()
    ]
    assert collect_multiset(result) == Counter(expected)
    status = ingest_workbooks(spark, source_dir).filter("table_name = 'orders'")
    assert (
        job_factory().unreadable().count()
        == status.filter("status = 'unreadable'").count()
        > 0
    )


def test_stream_without_input_files_returns_empty_result(spark, folder, tmp_path):
    (tmp_path / "db_order_updates.parquet").mkdir()
    stream = LandedTables(spark, str(tmp_path)).stream("db_order_updates")
    assert rows_of(MonthlyDeliveryStream(folder / "job").catch_up(stream)) == []


def test_state_table_stays_consistent_as_old_versions_expire(spark, folder):
    schema = {"key": "int", "value": "int"}
    table = StateTable(folder, schema, "key", rewrite_every=2)
    expected = {}
    for batch_id in range(7):
        assert dict(rows_of(table.read())) == expected
        changes = {batch_id % 3: batch_id, 10 + batch_id: None}
        table.write(batch_id, make_df(spark, schema, changes.items()))
        table.write(batch_id, make_df(spark, schema, [(99, 99)]))
        assert dict(rows_of(table.read(before=batch_id))) == expected
        expected |= changes
    assert list(VersionedFolder(folder).versions()) == [4, 5, 6]


def test_key_lookup_prunes_state_table_scan(spark, settings, folder):
    settings("spark.sql.adaptive.enabled", "false")
    table = StateTable(folder, {"key": "bigint"}, "key")
    table.write(0, spark.range(80_000).selectExpr("id * 7919 % 80000 AS key"))
    matched_df = table.read(
        keys=KeySet(make_df(spark, table.schema, [(5,), (79_000,), (None,)]), "key")
    )
    assert sorted(rows_of(matched_df)) == [(5,), (79_000,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 30_000
