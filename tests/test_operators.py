"""Tests for the DataFrame operators against brute-force reference implementations."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.operators.columns import (
    conform_to_schema,
    normalize_column_names,
    select_existing_columns,
)
from starmart.operators.components import connected_components
from starmart.operators.dedupe import (
    count_keys,
    deduplicate_by_key,
    build_new_id_bitmasks,
    filter_new_rows,
    filter_by_bitmasks,
)
from starmart.operators.hierarchy import compute_subtree_sums
from starmart.operators.lookup import join_dimension
from starmart.operators.merge import upsert
from starmart.operators.numbering import number_by_id, number_copies, number_rows
from tests.support.frames import collect_multiset, make_df, physical_plan, rows_of


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_column_names_are_normalized_by_name_then_alias(spark):
    df = make_df(
        spark,
        dict.fromkeys(["Order ID", "Company", "CompanyName", "Region"], "int"),
        [],
    )
    aliases = {"company_name": ["Company"], "state": ["Province", "Region"]}
    renamed = normalize_column_names(
        df, ["order_id", "company_name", "state", "city"], aliases
    )
    assert renamed.columns == ["order_id", "Company", "company_name", "state"]


def test_conform_to_schema_drops_adds_and_casts_columns(spark):
    df = make_df(spark, {"extra": "string", "id": "double"}, [("x", 3.0), ("y", None)])
    conformed = conform_to_schema(df, {"id": "bigint", "name": "string"})
    assert conformed.dtypes == [("id", "bigint"), ("name", "string")]
    assert rows_of(conformed) == [(3, None), (None, None)]
    assert select_existing_columns(df, ["id", "absent", "extra"]).columns == [
        "id",
        "extra",
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplicate_keeps_entire_first_row_per_key(spark, partitions):
    rows = [
        (1, 2, "later"),
        (1, 1, None),
        (None, 0, "no key"),
        (2, 5, "b"),
        (2, 5, "b"),
    ]
    df = make_df(spark, {"key": "int", "place": "int", "value": "string"}, rows)
    deduplicated = deduplicate_by_key(df.repartition(partitions), "key", "place")
    assert sorted(rows_of(deduplicated)) == [(1, 1, None), (2, 5, "b")]


def test_filter_new_rows_excludes_existing_and_partially_null_keys(spark):
    schema = {"a": "int", "b": "int"}
    incoming = make_df(spark, schema, [(1, 1), (1, 2), (1, None)])
    assert rows_of(
        filter_new_rows(incoming, make_df(spark, schema, [(1, 1)] * 2), "ab")
    ) == [(1, 2)]


def test_bitmask_filter_matches_anti_join(spark):
    schema = {"id": "bigint"}
    incoming = make_df(
        spark, schema, zip([*range(-200, 200), 63, 64, 2**63 - 1, -(2**63), None])
    )
    existing = make_df(spark, schema, zip([*range(-300, 300, 3), *range(64), None]))
    actual = filter_by_bitmasks(
        incoming, build_new_id_bitmasks(incoming, existing, "id"), "id"
    )
    assert collect_multiset(actual) == collect_multiset(
        filter_new_rows(incoming, existing, ["id"])
    )


def test_distinct_integers_are_counted_exactly(spark):
    keys = [*range(-130, 130), *range(0, 300, 7), 2**63 - 1, -(2**63), None, None]
    counts = count_keys(
        make_df(spark, {"key": "bigint"}, [(key,) for key in keys]), "key"
    )
    assert rows_of(counts) == [(len(keys), len(set(keys) - {None}))]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_across_range_partitions(spark, partitions):
    texts = [None, "", "a", 'q"\\', "Z", "é", "～", "🍞"]
    start = datetime(2024, 1, 1)
    keys = [
        (text, start + timedelta(microseconds=n)) for text in texts for n in range(150)
    ]
    shuffled_keys = random.Random(1).sample(keys, len(keys))
    df = make_df(spark, {"text": "string", "at": "timestamp_ntz"}, shuffled_keys)
    df = df.repartition(partitions)
    numbered = number_rows(df, "n", ["text", "at"], start=100, min_range_rows=10)
    sorted_keys = sorted(
        keys, key=lambda key: (key[0] is not None, key[0] or "", key[1])
    )
    assert rows_of(numbered) == [(*key, n) for n, key in enumerate(sorted_keys, 100)]
    assert len(count_rows_per_partition(numbered)) > 3


def test_range_partitions_stay_balanced_with_clustered_keys(spark):
    keys = spark.range(240_000).selectExpr("IF(id % 3 = 0, id * 1000000007, id) AS key")
    numbered = number_rows(keys, "n", ["key"])
    assert rows_of(numbered.selectExpr("count(DISTINCT n)", "max(n)")) == [
        (240_000, 240_000)
    ]
    assert max(count_rows_per_partition(numbered)) < 240_000 / 8 * 1.5


def test_number_by_id_handles_duplicate_and_null_raw_ids(spark):
    raw_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 5, nullif(id % 60000 - 30000, 9)) AS id"
    )
    numbered = number_by_id(deduplicate_by_key(raw_df, "id", "id"), "n", "id", raw_df)
    ids = sorted({row.id for row in raw_df.collect()} - {None})
    assert rows_of(numbered) == [(value, n) for n, value in enumerate(ids, 1)]


def test_number_rows_handles_empty_input(spark):
    assert rows_of(number_rows(spark.range(0), "n", ["id"])) == []


def test_duplicate_rows_are_numbered_and_spread_across_partitions(spark):
    df = make_df(spark, {"value": "string"}, [("a",)] * 100 + [(None,)] * 2)
    numbered = number_copies(df, "copy", copies_per_task=7)
    assert collect_multiset(numbered) == Counter(
        [*(("a", n) for n in range(1, 101)), (None, 1), (None, 2)]
    )
    assert max(count_rows_per_partition(numbered)) < 50


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_join_is_balanced_and_matches_left_join(
    spark, settings, no_broadcast, hot_key
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(90_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )
    dimension = spark.range(4000).selectExpr(
        "nullif(id % 3990, 0) AS key", "id AS value"
    )
    joined = join_dimension(df, dimension, "key", ["id"])
    assert collect_multiset(joined) == collect_multiset(
        df.join(dimension, "key", "left")
    )
    assert max(count_rows_per_partition(joined)) < joined.count() / 8 * 1.6


def test_row_numbers_and_salts_are_deterministic_after_shuffle_file_loss(
    spark, no_broadcast
):
    df = spark.range(90_000).selectExpr(
        "xxhash64(id) AS id", "IF(id % 3 = 0, 7, id) AS key"
    )
    joined = join_dimension(
        df, spark.range(50).selectExpr("id AS key", "-id AS value"), "key", ["id"]
    )
    numbered = number_rows(joined.withColumn("task", spark_partition_id()), "n", ["id"])
    expected = rows_of(numbered)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows_of(numbered) == expected


def test_small_dimension_is_broadcast_without_salting(spark):
    df = spark.range(90_000).selectExpr("id", "id % 2 AS key")
    plan = physical_plan(join_dimension(df, spark.range(10).toDF("key"), "key", ["id"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_upsert_replaces_whole_rows_and_preserves_surrogate_keys(spark):
    existing_rows = [(1, "a", "x"), (2, "b", None), (3, "c", "x"), (4, "d", "x")]
    existing = make_df(
        spark, {"key": "int", "code": "string", "value": "string"}, existing_rows
    )
    changes = [("a", None), ("b", None), ("c", "X"), ("e", "new")]
    incoming = make_df(spark, {"code": "string", "value": "string"}, changes)
    assert rows_of(upsert(existing, incoming, "code").orderBy("code")) == [
        (1, "a", None, "updated"),
        (2, "b", None, "unchanged"),
        (3, "c", "X", "updated"),
        (4, "d", "x", "unchanged"),
        (None, "e", "new", "inserted"),
    ]


@pytest.mark.parametrize("links_per_batch", [3, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, settings, links_per_batch
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_batch)
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((350, n) for n in range(300, 400)),
        (None, 1),
        (900, 900),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]

    labels = {node: node for edge in edges if None not in edge for node in edge}
    while unconverged_edges := [
        (a, b) for a, b in edges if a is not None and labels[a] != labels[b]
    ]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    actual = connected_components(make_df(spark, {"a": "bigint", "b": "bigint"}, edges))
    assert sorted(rows_of(actual)) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_graph_without_edges_has_no_components(spark):
    assert (
        rows_of(
            connected_components(make_df(spark, {"a": "string", "b": "string"}, []))
        )
        == []
    )


_RNG = random.Random(3)
HIERARCHIES = {
    "flat": {1: None, 2: 404},
    "own_manager": {1: 1, 2: 1},
    "deep_chain": {n: n + 1 for n in range(70)},
    "cycles_with_tails": {
        **{n: (n + 1) % 8 for n in range(8)},
        **{n: 10 + (n - 9) % 37 for n in range(10, 47)},
        **{n: n - 1 for n in range(47, 60)},
    },
    "tangle": {n: _RNG.choice([None, *range(310)]) for n in range(300)},
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_subtree_sums_count_each_node_once(spark, shape):
    parents = HIERARCHIES[shape]
    expected = Counter()
    for start_node in parents:
        visited, node = set(), start_node
        while node in parents and node not in visited:
            visited.add(node)
            node = parents[node]
        expected.update(dict.fromkeys(visited, start_node + 1))

    schema = {"node": "bigint", "parent": "bigint", "weight": "bigint"}
    nodes = make_df(
        spark, schema, [(node, parent, node + 1) for node, parent in parents.items()]
    )
    sums = compute_subtree_sums(nodes, ["weight"])
    assert sorted(rows_of(sums, "node", "total_weight")) == sorted(expected.items())


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("types", [("int", "bigint"), ("bigint", "int")])
def test_join_keys_match_across_integer_types(spark, settings, types, broadcast_limit):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = spark.range(20_000).selectExpr(
        "id", f"{types[0]}(IF(id % 2 = 0, 7, id % 100)) AS key"
    )
    dimension = spark.range(100).selectExpr(f"{types[1]}(id) AS key", "id AS found")
    assert (
        join_dimension(df, dimension, "key", ["id"]).filter("found = key").count()
        == 20_000
    )


def test_highly_compressed_input_is_numbered_across_multiple_partitions(
    spark, folder, tmp_path
):
    options = {"use_dictionary": False, "column_encoding": "DELTA_BINARY_PACKED"}
    pq.write_table(
        pa.table({"id": range(3_000_000)}), tmp_path / "ids.parquet", **options
    )
    numbered = number_rows(folder.read(), "number", ["id"], start=0).filter(
        "number = id"
    )
    assert (
        sum(sizes := count_rows_per_partition(numbered)) == 3_000_000 > 4 * max(sizes)
    )


def test_small_upsert_does_not_shuffle_existing_table(spark):
    existing = spark.range(10**10).selectExpr("id", "id % 7 AS value")
    plan = physical_plan(
        upsert(existing, spark.range(3).selectExpr("id", "0L AS value"), "id")
    )
    lines = plan.splitlines()
    exchange_inputs = [
        lines[n + 1] for n, line in enumerate(lines) if "Exchange hash" in line
    ]
    assert re.search("BroadcastHashJoin.*LeftAnti", plan) and "FullOuter" not in plan
    assert re.search("BroadcastHashJoin.*LeftSemi", plan)
    assert not any("10000000000" in line for line in exchange_inputs)
