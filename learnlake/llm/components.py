"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, when, xxhash64

from learnlake.llm.lookup import LookupTable
from learnlake.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each non-isolated ``node`` to the representative node of its ``component``.

    Uses iterative graph contraction: nodes merge into a nearby low-ranked node, and edges are relabelled. Ranks are
    hashes reseeded on each iteration, so even a chain roughly halves each time regardless of its ids, and a star
    collapses immediately. Each iteration is materialized to shared storage, and adjacency lists are never collected.

    Edge direction, duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    merge_history: list[LookupTable] = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        merge_history.append(merges := _merges(edges, seed=len(merge_history)))
        edges = _normalize_edges(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(edges, merges), merges
            )
        )
    if not merge_history:
        return edges.selectExpr("a AS node", "a AS component")
    components = merge_history.pop()
    for merges in reversed(merge_history):
        resolved = components.join(
            merges.table.selectExpr("node AS member", "component AS node"),
            ["member"],
            "left",
        )
        components = LookupTable(
            resolved.selectExpr(
                "member AS node", "coalesce(component, node) AS component"
            ),
            "node",
        )
    return components.table


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct(), "edges")


def _merges(edges: DataFrame, seed: int) -> LookupTable:
    """Map each node to its min-rank neighbour or that neighbour's own min-rank neighbour, whichever ranks lower."""

    def hash_rank(column: str) -> Column:
        return xxhash64(lit(seed), column)

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = LookupTable(
        adjacency.groupBy("node").agg(
            min_by("neighbour", hash_rank("neighbour")).alias("lowest")
        ),
        "node",
    )
    two_hop_paths = min_neighbours.join(
        min_neighbours.table.selectExpr("node AS member", "lowest AS node"), ["member"]
    )
    target = when(hash_rank("node") < hash_rank("lowest"), col("node")).otherwise(
        col("lowest")
    )
    return LookupTable(
        two_hop_paths.select(col("member").alias("node"), target.alias("component")),
        "node",
    )


def _relabel_and_reverse_edges(edges: DataFrame, merges: LookupTable) -> DataFrame:
    """Replace endpoint ``a`` with its merge target and reverse each edge, so a second call relabels the other endpoint."""
    return merges.join(edges.selectExpr("a AS node", "b"), ["b"]).selectExpr(
        "b AS a", "component AS b"
    )
