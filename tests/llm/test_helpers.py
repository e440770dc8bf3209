import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import joins
from starmart.llm.batches import iter_groups, map_texts, slice_batches
from starmart.llm.letters import CodePointBuffer
from starmart.llm.tiles import assign_blocks, replicate_to_tiles
from tests.llm.support import make_documents
from tests.support.frames import collect_multiset, make_df


def test_slice_batches_approximates_target_size_without_splitting_values():
    batch = pa.record_batch({"data": [b"x" * n for n in (4, 4, 30, 0, 4, 4, 4)]})
    assert [len(batch_slice) for batch_slice in slice_batches([batch], 10)] == [3, 2, 2]


def test_iter_groups_merges_groups_across_batch_boundaries():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [3], [3], [4, 5, 5])
    ]
    groups = [group["key"].to_pylist() for group in iter_groups(batches, "key")]
    assert groups == [[1, 1, 1], [2], [3, 3], [4], [5, 5]]


def test_output_column_replaces_passthrough_column_with_same_name(spark):
    docs = make_documents(spark, [(1, "né"), (None, None)])
    result = map_texts(
        docs, lambda texts: [map(len, texts)], {"size": "int"}, ["a.b", "size"]
    )
    assert result.columns == ["a.b", "size"]
    assert set(collect_multiset(result)) == {("mine", 3), ("mine", 0)}


def test_shingles_ignore_case_and_whitespace_and_respect_text_boundaries():
    texts = [text.encode() for text in ("É b c d", "", "é  B", "é\xa0b c")]
    hashes, text_indices = CodePointBuffer(texts).shingles(3)
    assert text_indices.tolist() == [0, 0, 2, 3]
    assert hashes[0] == hashes[3] and len(np.unique(hashes)) == 3


@pytest.mark.parametrize("n_words", [1, joins.FILTER_WORDS])
def test_bloom_filter_does_not_change_join_result(spark, monkeypatch, n_words):
    monkeypatch.setattr(joins, "FILTER_WORDS", n_words)
    left_df = make_df(
        spark, {"key": "bigint"}, [(key,) for key in [*range(300), 0, None]]
    )
    right_rows = [(key, "found") for key in [*range(0, 600, 3), None]]
    right_df = make_df(spark, {"key": "bigint", "note": "string"}, right_rows)
    expected = {(key, None if key % 3 else "found"): 1 for key in range(300)}
    expected |= {(0, "found"): 2, (None, "found"): 1}
    assert (
        collect_multiset(joins.bloom_left_join(left_df, right_df, ["key"])) == expected
    )
    assert joins.bloom_join(left_df, right_df, ["key"]).count() == 102


def test_bloom_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.bloom_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"]
        )


def test_group_aggregates_spread_skewed_group_across_partitions(
    spark, settings, no_broadcast
):
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).selectExpr("id", "IF(id < 8000, 0, id) AS grp")
    result = joins.with_group_aggregates(
        skewed_df, "grp", "count(*) AS n", having="n > 1"
    )
    partition_sizes = collect_multiset(result.selectExpr("n", "spark_partition_id()"))
    assert {n for n, _ in partition_sizes} == {partition_sizes.total()} == {
        8000
    } and max(partition_sizes.values()) < 2500


def test_tiles_cover_all_pairs_except_between_settled_members(spark):
    members_df = spark.range(400).selectExpr(
        "7 AS grp", "id", "1 AS size", "id >= 15 AS settled"
    )
    tiles = {}
    for tile, member in (
        replicate_to_tiles(assign_blocks(members_df, 10)).select("tile", "id").collect()
    ):
        tiles.setdefault(tile, set()).add(member)
    for member in range(15):
        assert set().union(*(tile for tile in tiles.values() if member in tile)) == set(
            range(400)
        )
    assert max(map(len, tiles.values())) < 40
    assert sum(399 in tile for tile in tiles.values()) == 2
