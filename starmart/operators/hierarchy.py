"""Subtree sums over a hierarchy of arbitrary depth, which may contain cycles."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.operators.lookup import join_dimension
from starmart.storage.scratch import iterate_until_converged


def compute_subtree_sums(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add `total_<measure>`, the sum of each measure over a `node` and all its descendants.

    A node with a null or unknown `parent` is a root. Nodes in a cycle are all reachable from each
    other, so each gets the sum over the whole cycle and its descendants.

    Uses pointer jumping. After k iterations, each node holds the totals of all nodes less than 2^k
    levels below it and points to the ancestor exactly 2^k levels above. Each iteration propagates
    the totals to that ancestor and doubles the distance. The state keeps one row per node, and
    depth d takes log2(d) iterations.
    """
    initial_state = nodes.selectExpr(
        "*",
        *(f"{name} AS total_{name}" for name in measures),
        "parent AS ancestor",
        "node AS smallest_passed",
        "false AS settled",
    )
    state = iterate_until_converged(
        initial_state,
        partial(_pointer_jump, measures=measures),
        _has_converged,
        "hierarchy",
    )
    return state.join(_compute_cycle_sums(state, measures), "node", "left").selectExpr(
        *nodes.columns,
        *(f"coalesce(cycle_{name}, total_{name}) AS total_{name}" for name in measures),
    )


def _pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    descendant_sums = state.groupBy(state.ancestor.alias("node")).agg(
        *(expr(f"sum(total_{name}) AS handed_{name}") for name in measures)
    )
    ancestors = state.selectExpr(
        "node AS ancestor",
        "ancestor AS next_ancestor",
        "smallest_passed AS next_smallest",
    )
    joined = join_dimension(state, ancestors, "ancestor", ["node"]).join(
        descendant_sums, "node", "left"
    )
    updates = {
        **{
            f"total_{name}": f"total_{name} + coalesce(handed_{name}, 0)"
            for name in measures
        },
        "ancestor": "next_ancestor",
        "smallest_passed": "least(smallest_passed, next_smallest)",
        "settled": "smallest_passed <= next_smallest",
    }
    return joined.selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in state.columns)
    )


def _filter_active_ancestors(state: DataFrame) -> DataFrame:
    return state.join(
        state.selectExpr("ancestor AS node").distinct(), "node", "left_semi"
    )


def _has_converged(state: DataFrame) -> bool:
    """Return whether all acyclic paths have ended and each cycle has converged on its minimum node.

    The nodes still referenced as ancestors all lie on cycles if and only if each has a distinct
    non-null parent.
    """
    condition = "count(*) = count(DISTINCT parent) AND count(*) = count_if(settled)"
    return _filter_active_ancestors(state).selectExpr(condition).first()[0]


def _compute_cycle_sums(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum each cycle separately, because pointer jumping wraps around it and double-counts."""
    members = _filter_active_ancestors(state).selectExpr(
        "node", "smallest_passed AS cycle"
    )
    sums_by_ancestor = state.groupBy(state.ancestor.alias("node")).agg(
        *(expr(f"sum({name}) AS {name}") for name in measures)
    )
    cycle_sums = (
        members.join(sums_by_ancestor, "node")
        .groupBy("cycle")
        .agg(*(expr(f"sum({name}) AS cycle_{name}") for name in measures))
    )
    return members.join(cycle_sums, "cycle")
