"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.operators.relational import aggregate_by
from footfall.runtime import Store


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``root``. Roots themselves are omitted.

    ``edge_list`` has two columns, the endpoints of each edge. The number of iterations is logarithmic in
    the component size. Adjacency lists are never collected: only each node's minimum neighbour is computed,
    materialized and joined back, so adaptive query execution can split the skewed join on high-degree nodes.
    """
    edges = edge_list.toDF("one", "other").selectExpr(
        "greatest(one, other) as node", "least(one, other) as root"
    )
    edges = store(edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, store), store)
    return edges


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = store(
        aggregate_by(edges, ["node"], smallest="min(root)")
    ).withColumnRenamed("node", "root")
    return store(
        edges.join(min_neighbours, "root", "left").selectExpr(
            "node", "coalesce(smallest, root) as root"
        )
    )


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(
        store(aggregate_by(edges, ["node"], smallest="min(root)")), "node"
    )
    return store(
        joined.selectExpr(
            "if(root = smallest, node, root) as node", "smallest as root"
        ).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (node, points)")
    return (
        aggregate_by(endpoints, ["node"], is_open="any(points) and count(*) > 1")
        .where("is_open")
        .count()
        == 0
    )
