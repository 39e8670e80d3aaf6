"""Connected components and tree roots, computed in a logarithmic number of joins.

Each step is materialized in the shared scratch folder. This keeps query plans short and limits
recomputation to one step when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stepwell.operators.skew import salted_join, with_group_aggregates
from stepwell.storage.scratch import materialize

_BOTH_DIRECTIONS = "inline(array(struct(high AS node, low AS neighbour), struct(low AS node, high AS neighbour)))"


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), which never increase the edge count, until every component
    is a star. Self-loops and edges with a null endpoint are ignored.
    """
    edges = materialize(
        edge_list.toDF("one", "other")
        .selectExpr(
            "inline(array(struct(greatest(one, other) AS high, least(one, other) AS low)))"
        )
        .where("high <> low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    members = edges.selectExpr("high AS node", "low AS component")
    return members.unionByName(
        edges.selectExpr("low AS node", "low AS component").distinct()
    )


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth``, given one ``parent`` per node.

    Uses pointer jumping, so a depth of d takes about log2(d) joins. Nodes on or below a cycle never
    reach a root and are excluded. All paths in a tree converge on its root, which skews the join
    key, so the join is salted.
    """
    paths = materialize(
        parents.selectExpr(
            "node", "parent AS ancestor", "1L AS depth", "false AS at_root"
        )
    )
    unresolved, resolved = paths, paths.limit(0)
    while True:
        next_hops = unresolved.unionByName(resolved).selectExpr(
            "node AS ancestor", "struct(ancestor, depth, at_root) AS next"
        )
        progress = Observation()
        paths = materialize(
            salted_join(unresolved, next_hops, "ancestor", "left", spread_by="node")
            .selectExpr(
                "node",
                "coalesce(next.ancestor, ancestor) AS ancestor",
                "depth + coalesce(next.depth, 0) AS depth",
                "coalesce(next.at_root, true) AS at_root",
            )
            .observe(
                progress,
                F.expr("bool_or(at_root) AND NOT bool_and(at_root) AS unfinished"),
            )
        )
        unresolved = paths.where("NOT at_root")
        resolved = resolved.unionByName(paths.where("at_root"))
        # Depths are contiguous: if this step resolved no nodes, the rest are on or below a cycle.
        if not progress.get["unfinished"]:
            return resolved.selectExpr("node", "ancestor AS root", "depth")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.selectExpr(_BOTH_DIRECTIONS)
    return (
        with_group_aggregates(
            neighbours,
            group="node",
            spread_by="neighbour",
            smallest=("min", "neighbour"),
        )
        .where("neighbour > node")
        .selectExpr("neighbour AS high", "least(node, smallest) AS low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        with_group_aggregates(
            edges, group="high", spread_by="low", smallest=("min", "low")
        )
        .selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    return (
        edges.selectExpr(_BOTH_DIRECTIONS)
        .groupBy("node")
        .agg(F.expr("bool_or(neighbour < node) AND count(1) > 1 AS is_inner"))
        .where("is_inner")
        .isEmpty()
    )
