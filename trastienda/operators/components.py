"""Connected components by randomised contraction.

Each node merges into the node with the lowest hash among itself and its neighbours, reseeding on
each iteration. This removes a constant fraction of nodes for any graph shape, so even long chains
need only O(log n) iterations, each on a smaller graph (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020). Merging by lowest node id has no
such guarantee but contracts a star in one iteration, so it is used while the edge count halves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.joins import lookup_join
from trastienda.scratch import durable


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns `a` and `b`.

    Returns `node` and `component`, the id of a representative node in that component. Nodes with
    only self-loops are excluded.
    """
    edges = _normalize_edges(edges)
    merge_mappings, prev_edge_count = [], math.inf
    while edge_count := edges.count():
        seed = None if 2 * edge_count <= prev_edge_count else len(merge_mappings)
        merge_mappings.append(_find_merge_targets(edges, seed))
        prev_edge_count = edge_count
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            edges = _relabel(
                edges, endpoint, merge_mappings[-1], spread_by=other_endpoint
            )
        edges = _normalize_edges(edges)

    labels = (
        merge_mappings.pop()
        if merge_mappings
        else _find_merge_targets(edges, seed=None)
    )
    for mapping_df in reversed(merge_mappings):
        labels = _relabel(mapping_df, "component", labels, spread_by="node")
    return labels.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("a <> b")
    return durable(
        non_loop_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int | None) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        rank = F.lit(0) if seed is None else F.xxhash64(F.lit(seed), node_col)
        return F.struct(rank.alias("hash"), F.col(node_col).alias("id"))

    bidirectional_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_sort_key = F.min(F.least(build_sort_key("node"), build_sort_key("neighbour")))
    return bidirectional_edges.groupBy("node").agg(
        min_sort_key["id"].alias("component")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined_df = lookup_join(df, lookup_df, [column], "left", spread_by)
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop("_label")
