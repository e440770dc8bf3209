"""Deduplicate embeddings by cosine similarity, keeping one vector per connected component.

Exact duplicates are collapsed into one weighted point. NN-descent builds a k-NN graph over the
points, and edges that meet the threshold become links. Neighbour lists still saturated at their
maximum size indicate a dense cluster, whose links are counted exactly without being materialized:
by the triangle inequality near the centroid, and by tiled comparison elsewhere. Finally, recall is
estimated by brute force on a sample of points. If it is below the target, the search is retried
with twice as many trees.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, size, xxhash64

from starmart.llm.arrays import to_list_array
from starmart.llm.batches import iter_groups, map_column, slice_batches
from starmart.llm.joins import with_group_aggregates
from starmart.llm.nn_descent import (
    NNDescentConfig,
    symmetrize_edges,
    refine_knn_graph,
    seed_pairs,
)
from starmart.llm.tiles import assign_blocks, replicate_to_tiles
from starmart.llm.vectors import l2_normalize
from starmart.operators.components import connected_components
from starmart.operators.lookup import join_dimension
from starmart.storage.scratch import materialize, stored_result

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the nearest-neighbour search.

    If `n_trees` is unset, the first attempt uses enough trees for a 0.1% miss rate on isolated
    links. The recall audit queries the `audit_size` points with the lowest hash against all points.
    """

    threshold: float = 0.9
    n_neighbours: int = 8
    max_neighbours: int = 32
    leaf_size: int = 1024
    n_trees: int | None = None
    block_size: int = 256
    audit_size: int = 1024
    target_recall: float = 0.98
    max_attempts: int = 4


@dataclass(frozen=True)
class LinkResult:
    """Per-vector deduplication results and the mean per-point recall on the audit sample."""

    vectors: DataFrame
    recall: float


def link_embeddings(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> LinkResult:
    """Compute `n_links`, `component_id` and `kept` for rows of integer `vec_id` and `embedding`.

    `n_links` counts the other rows whose double-precision cosine similarity meets the threshold.
    Each component is identified by its smallest id, and that vector is kept. Embeddings that are
    null, zero, or contain a null or non-finite value have no links. Rows with a null id also have
    no links; they get a null component and are kept. Shorter embeddings are zero-padded, and
    repeated rows count as ordinary duplicates. Raises RuntimeError if the target recall is not met.
    """
    is_valid = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf'))"""
    digest = "concat(hex(xxhash64(embedding)), ':', hex(xxhash64(1, embedding)))"
    hashed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"IF({is_valid}, {digest}, NULL) AS digest",
    )
    agg_exprs = expr("min(vec_id) AS id"), expr("count(*) AS weight")
    valid = hashed.filter("digest IS NOT NULL")
    points = materialize(valid.groupBy("digest", "embedding").agg(*agg_exprs), "points")
    link_counts, recall = _count_links_with_recall_check(points, config)

    link_totals = link_counts.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(link_counts.select("id", "linked_to")).toDF(
        "id", "component"
    )
    linked_points = (
        points.join(link_totals, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "digest",
            "weight - 1 + nvl(n, 0) AS n_links",
            "nvl(component, id) AS lowest",
        )
        .filter("n_links > 0")
    )
    invalid = hashed.filter("digest IS NULL").select("vec_id")
    digests = valid.select("vec_id", "digest")
    joined = join_dimension(
        digests, materialize(linked_points, "linked-points"), "digest", ["vec_id"]
    )
    result = joined.unionByName(invalid, allowMissingColumns=True).selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(lowest, vec_id) AS component_id",
        "nvl(lowest = vec_id, true) AS kept",
    )
    return LinkResult(result, recall)


def _count_links_with_recall_check(
    points: DataFrame, config: SearchConfig
) -> tuple[DataFrame, float]:
    n_points, n_dimensions = points.agg(count("*"), F.max(size("embedding"))).first()
    descent = NNDescentConfig(
        n_dimensions or 1,
        config.threshold,
        config.n_neighbours,
        config.max_neighbours,
        config.leaf_size,
    )
    trees = range(config.n_trees or descent.trees_needed(n_points, miss_rate=1e-3))
    seeds = seed_pairs(points, descent, trees)
    ground_truth = materialize(
        _count_links_brute_force(points, descent, config.audit_size), "audit"
    )
    for attempt in range(config.max_attempts):
        if attempt:
            trees = range(trees.stop, 2 * trees.stop)
            seeds = seeds.union(seed_pairs(points, descent, trees)).distinct()
        link_counts = _tallies(points, seeds, descent, config.block_size)
        audit = (
            ground_truth.join(link_counts, "id", "left")
            .groupBy("id", "n_true")
            .agg(expr("sum(n) AS n"))
        )
        (recall,) = audit.agg(expr("nvl(avg(nvl(n, 0) / n_true), 1)")).first()
        log.info("%d trees gave a recall of %.4f", trees.stop, recall)
        if recall >= config.target_recall:
            return link_counts, recall
    raise RuntimeError(f"the recall is only {recall:.4f} with {trees.stop} trees")


@stored_result
def _tallies(
    points: DataFrame, seeds: DataFrame, descent: NNDescentConfig, block_size: int
) -> DataFrame:
    """Return (`id`, `linked_to`) edges whose `n` sums to the total weight linked to each `id`."""
    graph = refine_knn_graph(points, seeds, descent)
    links = symmetrize_edges(
        graph.filter(col("cosine") >= descent.threshold).select("src", "dst")
    )
    weights = points.selectExpr("id AS linked_to", "weight AS n")
    link_counts = links.distinct().toDF("id", "linked_to").join(weights, "linked_to")
    saturated = graph.filter("is_crowded").select("src")
    if not saturated.isEmpty():
        dense_edges = symmetrize_edges(graph.select("src", "dst").union(seeds)).join(
            saturated, "src", "semi"
        )
        components = connected_components(dense_edges).toDF("id", "grp")
        clusters = components.selectExpr(
            "explode(array(id, grp)) AS id", "grp"
        ).distinct()
        non_cluster_counts = (
            link_counts.join(clusters, "id", "left")
            .join(clusters.toDF("linked_to", "grp"), ["linked_to", "grp"], "left_anti")
            .drop("grp")
        )
        cluster_counts = _count_links_in_dense_clusters(
            points.join(clusters, "id"), descent, block_size
        )
        link_counts = non_cluster_counts.unionByName(cluster_counts)
    return link_counts


def _count_links_in_dense_clusters(
    members: DataFrame, descent: NNDescentConfig, block_size: int
) -> DataFrame:
    """Count the links within each dense cluster exactly.

    Members within half the threshold angle of the centroid are all linked to each other, so those
    pairs need no comparison.
    """

    def normalize(embeddings: pa.ListArray) -> list[pa.Array]:
        unit_vectors = l2_normalize(embeddings, descent.n_dimensions)
        return [
            to_list_array(
                unit_vectors.ravel(), np.full(len(unit_vectors), descent.n_dimensions)
            )
        ]

    new_cols = {"unit": "array<double>"}
    keep = ["grp", "id", "weight"]
    normalized = materialize(
        map_column(members, col("embedding"), normalize, new_cols, keep), "crowds"
    )
    centroids = (
        normalized.selectExpr("grp", "posexplode(unit) AS (axis, x)")
        .groupBy("grp", "axis")
        .agg(F.sum("x").alias("x"))
        .groupBy("grp")
        .agg(
            expr("sort_array(collect_list(struct(axis, x))).x AS centre"),
            expr("sqrt(sum(x * x)) AS norm"),
        )
    )
    dot_product = (
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
    )
    core_cosine = math.cos(math.acos(descent.threshold) / 2) + 1e-9
    flagged = join_dimension(normalized, centroids, "grp", ["id"]).selectExpr(
        *normalized.columns,
        "1 AS size",
        f"{dot_product} > {core_cosine}D * norm AS settled",
    )
    blocked = materialize(assign_blocks(flagged, block_size), "crowd-blocks")

    agg_exprs = "sum(weight) AS total", "min(id) AS linked_to"
    core = with_group_aggregates(blocked.filter("block >= n_open"), "grp", *agg_exprs)
    core_counts = core.selectExpr("id", "total - weight AS n", "linked_to")
    tiles = replicate_to_tiles(blocked).select(
        "tile", "id", "weight", "block", "partner", "unit"
    )
    count_links = partial(_count_links_in_tiles, threshold=descent.threshold)
    return core_counts.union(
        tiles.mapInArrow(count_links, "id bigint, n bigint, linked_to bigint")
    )


def _count_links_in_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for tile in iter_groups(batches, "tile"):
        ids, weights, blocks, partners = (
            column.to_numpy() for column in tile.columns[1:5]
        )
        unit_vectors = tile["unit"].flatten().to_numpy().reshape(len(ids), -1)
        adjacency = np.triu(
            (unit_vectors @ unit_vectors.T >= threshold)
            & (partners[:, None] == blocks),
            1,
        )
        adjacency = adjacency | adjacency.T
        # Find connected components by propagating the minimum label until convergence.
        labels, prev_labels = np.arange(len(ids)), None
        while not np.array_equal(labels, prev_labels):
            prev_labels = labels
            min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
            labels = min_labels[min_labels]
        yield pa.record_batch(
            {"id": ids, "n": adjacency @ weights, "linked_to": ids[labels]}
        )


def _count_links_brute_force(
    points: DataFrame, descent: NNDescentConfig, n_queries: int
) -> DataFrame:
    """Return the `id` and exact linked weight `n_true` of each query point that has links."""
    queries = (
        points.orderBy(xxhash64("id"))
        .limit(n_queries)
        .select("id", "embedding")
        .toArrow()
    )
    query_ids = queries["id"].to_numpy()
    query_vectors = l2_normalize(
        queries["embedding"].combine_chunks(), descent.n_dimensions
    )

    def count_partition_links(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(query_ids), np.int64)
        for block in slice_batches(batches, descent.leaf_size * descent.n_dimensions):
            cosines = (
                query_vectors @ l2_normalize(block["embedding"], descent.n_dimensions).T
            )
            is_linked = (cosines >= descent.threshold) & (
                query_ids[:, None] != block["id"].to_numpy()
            )
            totals += is_linked @ block["weight"].to_numpy()
        yield pa.record_batch({"id": query_ids, "n": totals}).filter(totals > 0)

    partial_counts = points.select("id", "weight", "embedding").mapInArrow(
        count_partition_links, "id bigint, n bigint"
    )
    return partial_counts.groupBy("id").agg(F.sum("n").alias("n_true"))
