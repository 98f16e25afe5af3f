"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Long chains collapse in a logarithmic number of steps, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import ScratchDir


def component_roots(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return (node, root) for every non-root node, where root is its component's minimum node.

    ``edges`` has two columns of one orderable type. Each step is materialized to truncate lineage.
    """
    src, dst = edges.columns
    graph = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    graph = scratch.keep(graph.filter("node != root").distinct())
    while not _has_converged(graph):
        graph = scratch.keep(_small_star(scratch.keep(_large_star(graph))))
    return graph


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup(edges, min_neighbours, ["node"])
    return joined.select(child.alias("node"), F.col("lowest").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    return (
        edges.unpivot([], ["node", "root"], "end", "vertex")
        .groupBy("vertex")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("end") == "node").alias("has_root"),
        )
        .filter("has_root AND degree > 1")
        .isEmpty()
    )
