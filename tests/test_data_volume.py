"""Tests for the shuffle volume and on-disk size of large tables."""

import re
from collections import Counter
from pathlib import Path

import pytest

from starmart.model.star import StarSchema
from starmart.model.tables import TABLES
from starmart.model.view import star_join
from starmart.operators.codebook import DictionaryEncoder
from starmart.operators.dedupe import BLOOM_FILTER_BITS
from starmart.operators.merge import upsert
from starmart.reports.listings import order_details
from starmart.warehouse.load import load_warehouse
from starmart.warehouse.store import Warehouse
from starmart.warehouse.sync import sync_warehouse
from tests.support.frames import collect_multiset, make_df


def count_shuffled_rows(plan):
    metrics = plan.metrics()
    children = plan.children()
    rows_written = (
        metrics.apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


@pytest.mark.parametrize("key", ["id", "id * -1000003", "string(id)"])
def test_upsert_shuffles_few_unaffected_rows(spark, settings, no_broadcast, key):
    settings("spark.sql.adaptive.enabled", "false")
    existing = spark.range(100_000).selectExpr(f"{key} AS key", "0 AS value")
    incoming = spark.range(99_900, 100_100).selectExpr(
        f"{key} AS key", "int(id % 2) AS value"
    )
    outcomes = upsert(existing, incoming, "key").groupBy("outcome").count()
    assert dict(outcomes.collect()) == {
        "unchanged": 99_950,
        "updated": 50,
        "inserted": 100,
    }
    assert 0 < count_shuffled_rows(outcomes._jdf.queryExecution().executedPlan()) < 2000


def test_upsert_handles_bloom_filter_collisions(spark):
    unchanged_keys = [None, 0, BLOOM_FILTER_BITS + 1, 1 - BLOOM_FILTER_BITS, -(2**63)]
    existing = make_df(
        spark,
        {"key": "bigint", "value": "int"},
        [(key, 0) for key in (1, *unchanged_keys)],
    )
    incoming = make_df(
        spark, {"key": "int", "value": "int"}, [(1, 1), (BLOOM_FILTER_BITS, 1)]
    )
    expected = [(1, 1, "updated"), (BLOOM_FILTER_BITS, 1, "inserted")]
    expected += [(key, 0, "unchanged") for key in unchanged_keys]
    assert collect_multiset(upsert(existing, incoming, "key")) == Counter(expected)


def test_warehouse_tracks_row_outcomes_for_latest_run(spark, small, folder):
    warehouse = Warehouse(folder)
    star = StarSchema(spark, small)
    load_outcomes, sync_outcomes, resync_outcomes = (
        collect_multiset(
            warehouse.read_outcomes("fact_orders", job(warehouse, star).run), "outcome"
        )
        for job in (load_warehouse, sync_warehouse, sync_warehouse)
    )
    assert load_outcomes == {("inserted",): 6}
    assert sync_outcomes == {("inserted",): 1, ("updated",): 2, ("unchanged",): 4}
    assert resync_outcomes == {("unchanged",): 7}


def test_warehouse_stores_sequential_keys_in_under_one_byte_each(spark, folder):
    location = Warehouse(folder).staging(1) / "keys"
    assert location.write(spark.range(100_000, numPartitions=1)).count() == 100_000
    assert sum(file.stat().st_size for file in Path(location.path).iterdir()) < 100_000


@pytest.fixture
def order_shuffles(capsys):
    """Return a function that lists the input columns of each shuffle of orders in a query plan."""

    def get_shuffle_columns(df):
        df.explain("formatted")
        inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [
            set(re.findall(r"(\w+)#", names))
            for names in inputs
            if "order_id#" in names
        ]

    return get_shuffle_columns


def test_order_view_does_not_shuffle_derivable_columns(
    spark, settings, data_dir, order_shuffles
):
    settings("spark.sql.autoBroadcastJoinThreshold", "30k")
    view = StarSchema.from_folder(spark, str(data_dir / "sf0.1")).order_view
    shuffled_columns = set().union(*order_shuffles(view))
    assert "emp_last" in shuffled_columns
    assert not shuffled_columns & {"date_key", "orders_not_delivered", "employee"}
    assert not shuffled_columns & {"region_key", "region_name", "territory_name"}


def test_order_view_is_unchanged_without_territory_broadcast(
    spark, settings, awkward_dir
):
    expected = collect_multiset(StarSchema.from_folder(spark, awkward_dir).order_view)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        collect_multiset(StarSchema.from_folder(spark, awkward_dir).order_view)
        == expected
    )


@pytest.mark.parametrize(
    ("max_labels", "columns"), [(3, ["id", "_place"]), (2, ["id", "a", "b"])]
)
def test_dictionary_encoding_round_trips_at_any_cardinality(spark, max_labels, columns):
    rows = [(1, 'é "x"', None), (2, 'é "x"', ""), (3, None, None), (4, None, None)]
    df = make_df(spark, {"id": "int", "a": "string", "b": "string"}, rows)
    encoder = DictionaryEncoder({"_place": df.select("a", "b").distinct()}, max_labels)
    assert encoder.encode(df).columns == columns
    assert collect_multiset(
        encoder.decode(encoder.encode(df)), "id", "a", "b"
    ) == Counter(rows)


def test_star_join_adds_small_dimensions_last(spark, small, folder, order_shuffles):
    star = StarSchema(spark, small)
    tables = {name: (folder / name).write(getattr(star, name)) for name in TABLES}
    attribute_exprs = (
        f"string(id) AS {name}" for name in ("company", "city", "country_region")
    )
    tables["dim_customer"] = spark.range(10**9).selectExpr(
        "id AS customer_key", *attribute_exprs
    )
    assert order_shuffles(star_join(tables)) == [set(TABLES["fact_orders"].columns)]
