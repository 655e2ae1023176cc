"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tillhouse.llm.joins import salted_left_join
from tillhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `(node, other)`, return `(node, root)` for every non-root node. A root is its component's minimum.

    The number of iterations is logarithmic in the length of the longest path. Adjacency lists are never collected:
    each node's minimum neighbour is aggregated and joined back.
    """
    edges = _canonicalize_edges(edges)
    while True:
        symmetric_edges = edges.unionByName(
            edges.select(col("other").alias("node"), col("node").alias("other"))
        )
        min_neighbours = _find_min_neighbours(symmetric_edges)
        if min_neighbours.filter(
            (col("least") < col("node")) & (col("uses") > 1)
        ).isEmpty():
            return edges.withColumnRenamed("other", "root")
        large_star = salted_left_join(
            symmetric_edges.filter(col("other") > col("node")), min_neighbours, "node"
        )
        edges = _canonicalize_edges(
            large_star.select(least("node", "least").alias("node"), "other")
        )
        min_neighbours = _find_min_neighbours(edges)
        small_star = salted_left_join(edges, min_neighbours, "node").select(
            col("least").alias("node"), "other"
        )
        edges = _canonicalize_edges(
            small_star.unionByName(
                min_neighbours.select("node", col("least").alias("other"))
            )
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from its larger node to its smaller, and deduplicate."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return materialize(
        edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node").agg(
            F.min("other").alias("least"), count("*").alias("uses")
        )
    )
