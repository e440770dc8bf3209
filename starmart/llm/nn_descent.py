"""Build an approximate k-nearest-neighbour graph under cosine similarity.

Implements NN-descent (Dong, Charikar and Li, 2011) with joins. The graph is initialized from
random-projection trees instead of random neighbours, because an isolated pair of near duplicates
would otherwise not be found in high dimensions. Neighbour lists only hold vectors similar enough
to share a linked neighbour, so isolated vectors add no cost after initialization.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, lit, row_number, struct, xxhash64

from starmart.llm.arrays import to_list_array
from starmart.llm.batches import map_column
from starmart.llm.vectors import l2_normalize
from starmart.storage.scratch import iterate_until_converged, materialize, stored_result

CODE_BITS = 40
MIN_TREES = 8
QUANTIZATION_ERROR = 0.01


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters for `points`, a materialized table of distinct vectors (`id`, `embedding`).

    Each neighbour list starts with a capacity of `n_neighbours`. A list filled with neighbours
    that meet `threshold` is saturated, and its capacity doubles, up to `max_neighbours`.
    """

    n_dimensions: int
    threshold: float
    n_neighbours: int
    max_neighbours: int
    leaf_size: int

    @property
    def floor(self) -> float:
        """The minimum cosine similarity of two vectors that both meet `threshold` with a third."""
        return math.cos(min(2 * math.acos(self.threshold), math.pi))

    def trees_needed(self, n_points: int, miss_rate: float) -> int:
        """Estimate the tree count for a false negative rate of `miss_rate` at the threshold."""
        depth = math.log2(max(n_points / self.leaf_size, 1)) + 1
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** depth
        return max(math.ceil(-math.log(miss_rate) / collision_prob), MIN_TREES)


@stored_result
def seed_pairs(
    points: DataFrame, descent: NNDescentConfig, tree_ids: range
) -> DataFrame:
    """Return candidate pairs (`src`, `dst`) of similar vectors sharing a leaf in any given tree.

    Sorting by random-hyperplane hash linearizes each tree. Leaves are equal-sized runs of that
    order, so dense clusters cannot produce oversized leaves. Vectors are quantized to one byte per
    dimension for the shuffle.
    """

    def compute_sketches(embeddings: pa.ListArray) -> list[pa.Array]:
        unit_vectors = l2_normalize(embeddings, descent.n_dimensions)
        codes = []
        for tree_id in tree_ids:
            planes = np.random.default_rng(tree_id).standard_normal(
                (descent.n_dimensions, CODE_BITS)
            )
            codes.append(
                (tree_id << CODE_BITS)
                + (unit_vectors @ planes > 0) @ 2 ** np.arange(CODE_BITS)
            )
        quantized = np.rint(
            127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
        ).astype(np.int8)
        point_codes = to_list_array(
            np.column_stack(codes).ravel(), np.full(len(unit_vectors), len(tree_ids))
        )
        return [point_codes, [row.tobytes() for row in quantized]]

    output_types = {"codes": "array<bigint>", "coarse": "binary"}
    sketches = map_column(
        points, col("embedding"), compute_sketches, output_types, ["id"]
    )
    rows = materialize(sketches, "sketches").selectExpr(
        "explode(codes) AS code", "id", "coarse"
    )
    sort_keys = col("code"), xxhash64("code", "id")
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    pairs = sorted_rows.mapInArrow(
        partial(_generate_leaf_pairs, descent=descent), "src bigint, dst bigint"
    )
    return _canonicalize_pairs(pairs)


def refine_knn_graph(
    points: DataFrame, seeds: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Refine neighbour lists until convergence and return them as (`src`, `dst`, `cosine`) edges.

    `is_crowded` flags lists that are still saturated at `max_neighbours`.
    """
    seed_ids = symmetrize_edges(seeds).selectExpr("src AS id")
    seed_points = materialize(
        points.select("id", "embedding").join(seed_ids, "id", "semi"), "near-points"
    )

    def step(graph: DataFrame) -> DataFrame:
        existing_edges = graph.selectExpr("src", "dst", "cosine", "false AS is_new")
        return _keep_top_neighbours(
            existing_edges.union(
                _score_pairs(_find_two_hop_pairs(graph), seed_points, descent)
            ),
            descent,
        )

    initial_graph = _keep_top_neighbours(
        _score_pairs(seeds, seed_points, descent), descent
    )
    return iterate_until_converged(
        initial_graph,
        step,
        lambda graph: graph.filter("is_new").isEmpty(),
        "neighbours",
    )


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Return each edge in both directions: as given, and with `src` and `dst` swapped."""
    return pairs.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *pairs.columns[2:]
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return ordered.filter("src < dst").distinct()


def _generate_leaf_pairs(
    batches: Iterable[pa.RecordBatch], descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["id"].to_numpy()
        quantized = np.frombuffer(b"".join(batch["coarse"].to_pylist()), np.int8)
        unit_vectors = quantized.reshape(len(ids), descent.n_dimensions).astype(
            np.float32
        )
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        for leaf in np.array_split(
            np.arange(len(ids)), len(ids) // descent.leaf_size + 1
        ):
            cosines = unit_vectors[leaf] @ unit_vectors[leaf].T
            np.fill_diagonal(cosines, -2)
            is_candidate = cosines >= descent.floor - QUANTIZATION_ERROR
            rows = np.flatnonzero(is_candidate.any(axis=1))
            k = min(descent.n_neighbours, len(leaf) - 1)
            top_k = np.argpartition(-cosines[rows], k, axis=1)[:, :k]
            # Also include the first candidate, since top-k edges never leave a dense cluster.
            neighbours = np.column_stack([top_k, is_candidate[rows].argmax(axis=1)])
            src, dst = rows.repeat(k + 1), neighbours.ravel()
            pairs = pa.record_batch({"src": ids[leaf[src]], "dst": ids[leaf[dst]]})
            yield pairs.filter(is_candidate[src, dst])


def _find_two_hop_pairs(graph: DataFrame) -> DataFrame:
    """Return two-hop pairs that use at least one new edge and are not yet in the graph."""
    first_hop = graph.filter("NOT is_crowded").selectExpr(
        "src", "dst AS via", "is_new AS first_is_new"
    )
    second_hop = graph.selectExpr("src AS via", "dst", "is_new")
    pairs = _canonicalize_pairs(
        first_hop.join(second_hop, "via").filter("first_is_new OR is_new")
    )
    return pairs.join(
        symmetrize_edges(graph.select("src", "dst")), ["src", "dst"], "left_anti"
    )


def _score_pairs(
    pairs: DataFrame, points: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return pairs whose exact cosine meets `descent.floor`, as new edges in both directions."""

    def compute_cosines(vector_pairs: pa.StructArray) -> list[np.ndarray]:
        left, right = (
            l2_normalize(side, descent.n_dimensions) for side in vector_pairs.flatten()
        )
        return [np.einsum("ij,ij->i", left, right)]

    with_embeddings = pairs.join(points.toDF("src", "one"), "src").join(
        points.toDF("dst", "other"), "dst"
    )
    input_col = struct("one", "other")
    output_types = {"cosine": "double"}
    scored = map_column(
        with_embeddings, input_col, compute_cosines, output_types, ["src", "dst"]
    )
    similar_pairs = scored.filter(col("cosine") >= descent.floor)
    return symmetrize_edges(similar_pairs).withColumn("is_new", lit(True))


def _keep_top_neighbours(edges: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Keep the top k neighbours per `src`, doubling k up to `max_neighbours` while saturated."""
    src_window = Window.partitionBy("src")
    initial_k = descent.n_neighbours
    doublings_sql = (
        f"IF(n_links < {initial_k}, 0, log2(n_links DIV {initial_k} + 0.5) + 1)"
    )
    return (
        edges.withColumn(
            "place", row_number().over(src_window.orderBy(desc("cosine"), "dst"))
        )
        .filter(f"place <= {descent.max_neighbours}")
        .withColumn(
            "n_links", count_if(col("cosine") >= descent.threshold).over(src_window)
        )
        .filter(f"place <= shiftleft({initial_k}, int({doublings_sql}))")
        .selectExpr(*edges.columns, f"n_links = {descent.max_neighbours} AS is_crowded")
    )
