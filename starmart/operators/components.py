"""Connected components of a graph.

This uses the large-star and small-star operations of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). They never increase the edge count, and the number of iterations grows
only logarithmically with component size, regardless of the graph's diameter.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.operators.lookup import join_dimension
from starmart.storage.scratch import iterate_until_converged


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in the two-column edge list `links` to its `component`.

    A component is identified by its smallest node. These root nodes are omitted from the result,
    as are isolated nodes.
    """
    stars = iterate_until_converged(
        _merge_within_batches(_orient_edges(links)),
        _contract_edges,
        _is_star_forest,
        "components",
    )
    return stars.distinct().toDF("node", "component")


def _orient_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge from its `high` node to its `low` node."""
    non_loop_edges = links.toDF("one", "other").filter("one != other")
    return non_loop_edges.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )


def _contract_edges(links: DataFrame) -> DataFrame:
    # Large-star: repoint each edge to the minimum neighbour of its low node.
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("high", "low")
    large_star = join_dimension(links, min_neighbours, "low", ["high"]).selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )
    # Small-star: connect each node and its other lower neighbours to its minimum neighbour.
    small_star = join_dimension(
        large_star, _find_min_neighbours(large_star), "high", ["low"], probe=links
    ).selectExpr("IF(low = smallest, high, low)", "smallest")
    return _merge_within_batches(_orient_edges(small_star))


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(expr("min(low) AS smallest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether the high node of every edge has exactly one neighbour."""
    adjacency = links.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    violates_star = expr("min(other) < node AND min(other) < max(other) AS tangled")
    return adjacency.groupBy("node").agg(violates_star).filter("tangled").isEmpty()


def _merge_within_batches(links: DataFrame) -> DataFrame:
    """Run union-find within each Arrow batch to save iterations without a shuffle."""

    def merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents = {}
            for high, low in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
                roots = find_root(high, parents), find_root(low, parents)
                if roots[0] != roots[1]:
                    parents[max(roots)] = min(roots)
            nodes = list(parents)
            yield pa.record_batch(
                [nodes, [find_root(node, parents) for node in nodes]], batch.schema
            )

    def find_root(node, parents: dict):
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    return links.mapInArrow(merge_batches, links.schema)
