"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from muster.llm.joins import join_group_totals
from muster.workspace import briefly_materialized, materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("low", "high"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = join_group_totals(
        _symmetrize_edges(edges), "node", "neighbour", F.min("neighbour").alias("least")
    )
    larger_df = neighbours_df.filter(col("neighbour") > col("node"))
    return larger_df.select(
        col("neighbour").alias("high"), least("node", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours_df = join_group_totals(edges, "high", "low", F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return neighbours_df.select(new_high.alias("high"), col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: in a star forest, every node with a smaller neighbour has degree 1."""
    node_stats_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return node_stats_df.filter("least < node AND degree > 1").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted from the output. Duplicate edges, self-loops and edges with a null
    endpoint are ignored. Every step reads a table materialized in shared storage, so losing an executor only reruns
    its tasks for that step.
    """
    valid_edges = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    edges = valid_edges.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )
    with ExitStack() as checkpoints:
        while True:
            with checkpoints.pop_all():
                edges = checkpoints.enter_context(
                    briefly_materialized(edges.distinct())
                )
            if _is_star_forest(edges):
                return materialize(edges.toDF("node", "component"))
            edges = _small_star(
                checkpoints.enter_context(briefly_materialized(_large_star(edges)))
            )
