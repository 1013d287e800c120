"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.joins import salted_join
from fitloom.runtime.storage import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its component's smallest node, `root`. Root nodes are omitted.

    Edges point from the larger node to the smaller, and a node's parent is its smallest target. Each iteration applies
    pointer jumping to parent edges and moves a node's other edges to its parent (based on Liu and Tarjan 2019). Path
    lengths halve on each iteration, and the edge count never increases.
    """
    edges = materialize(_orient_edges(edge_list, *edge_list.columns).distinct())
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("root").alias("own"))
        with_parent = salted_join(edges, parents, ["node"], F.col("root"))
        with_both_parents = salted_join(
            with_parent, parents.toDF("root", "next"), ["root"], F.col("node")
        )
        is_parent_edge = F.col("root") == F.col("own")
        source = F.when(is_parent_edge, F.col("node")).otherwise(F.col("own"))
        next_edges = materialize(
            _orient_edges(
                with_both_parents, source, F.coalesce("next", "root")
            ).distinct()
        )
        release(edges)
        edges = next_edges
    return edges


def _orient_edges(
    edge_list: DataFrame, source: Column | str, target: Column | str
) -> DataFrame:
    edges = edge_list.select(
        F.greatest(source, target).alias("node"), F.least(source, target).alias("root")
    )
    return edges.filter(F.col("node") != F.col("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_target", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.sum(1 - F.col("is_target")).alias("links"), F.max("is_target").alias("target")
    )
    return not node_stats.filter(F.col("links") + F.col("target") > 1).count()
