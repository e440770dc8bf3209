import logging
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.embedding_dedup import SearchConfig, link_embeddings
from starmart.llm.nn_descent import NNDescentConfig, refine_knn_graph
from tests.llm.support import reference_connected_components, make_df_from_columns
from tests.support.frames import collect_multiset


def vectors(spark, rows):
    ids, embeddings = zip(*rows) if rows else ((), ())
    df = make_df_from_columns(
        spark,
        "vec_id bigint, embedding array<float>",
        vec_id=(ids, pa.int64()),
        embedding=(embeddings, pa.list_(pa.float32())),
    )
    return df.repartition(3).selectExpr(
        "*", "'mine' AS id", "0 AS digest", "NULL AS weight"
    )


def generate_cluster(rng, size, stddev, centre=None):
    centre = rng.normal(size=32) if centre is None else centre
    return (centre + stddev * rng.normal(size=(size, 32))).astype(np.float32)


def brute_force_dedup(matrix):
    normalized = matrix / np.linalg.norm(
        matrix.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = normalized @ normalized.T >= 0.9
    labels = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return {
        (n, adjacency[n].sum() - 1, label, n == label): 1 for n, label in labels.items()
    }


def test_matches_brute_force_across_cluster_sizes(spark):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=32)
    clusters = [
        generate_cluster(rng, 600, 10),
        *(generate_cluster(rng, size, 0.3) for size in [2] * 60 + [3, 5, 12]),
    ]
    clusters += [
        generate_cluster(rng, 20, 0.02),
        generate_cluster(rng, 40, 0),
        generate_cluster(rng, 120, 0.3),
    ]
    clusters += [
        generate_cluster(rng, 150, 0.02, centre),
        generate_cluster(rng, 60, 0.02, generate_cluster(rng, 1, 0.4, centre)),
    ]
    matrix = rng.permutation(np.concatenate([*clusters, clusters[-1][:9]]))
    result = link_embeddings(
        vectors(spark, list(enumerate(matrix))), SearchConfig(block_size=32)
    )
    assert collect_multiset(result.vectors) == brute_force_dedup(matrix)
    assert result.recall == 1


def test_nn_descent_fills_and_expands_neighbour_lists(spark):
    rows = list(enumerate(generate_cluster(np.random.default_rng(1), 7, 0.05)))
    points = vectors(spark, rows).selectExpr("vec_id AS id", "embedding")
    chain_edges = spark.range(6).selectExpr("id AS src", "id + 1 AS dst")
    graph = refine_knn_graph(
        points,
        chain_edges,
        NNDescentConfig(32, 0.9, n_neighbours=2, max_neighbours=8, leaf_size=64),
    )
    assert collect_multiset(graph, "src", "is_crowded") == {
        (n, False): 6 for n in range(7)
    }


def test_adds_trees_when_recall_is_below_target(spark, caplog):
    rng = np.random.default_rng(2)
    rows = list(
        enumerate(np.concatenate([generate_cluster(rng, 2, 0.25) for _ in range(200)]))
    )
    config = SearchConfig(leaf_size=16, n_trees=2, target_recall=0.85)
    with caplog.at_level(logging.INFO, "starmart.llm"):
        assert link_embeddings(vectors(spark, rows), config).recall >= 0.85
    assert "4 trees" in caplog.text


def test_invalid_vectors_have_no_matches(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [1, inf], [1, -inf]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3e38, 0]),
        (21, [1e-40]),
        (21, [1e-40]),
        (None, [1, 0]),
    ]
    expected = [(n, 0, n, True) for n in range(len(invalid_vectors))]
    expected += [(20, 2, 20, True), *[(21, 2, 20, False)] * 2, (None, 0, None, True)]
    assert collect_multiset(link_embeddings(vectors(spark, rows)).vectors) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    result = link_embeddings(vectors(spark, []))
    assert (result.vectors.count(), result.recall) == (0, pytest.approx(1))
