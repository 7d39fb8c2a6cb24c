"""Connected components by repeated linking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint_to_parquet
from mastline.operators.lookup import LookupTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given undirected edges (``node``, ``root``).

    The smallest node has no row of its own. In each iteration a node's parent is its smallest neighbour;
    the edge to the parent is redirected to the grandparent, and every other edge is redirected to the
    parents of its endpoints. The edge count never grows, and path lengths halve. High-degree nodes do not
    cause skew: parents are computed by partial aggregation and joined back with a broadcast or salted join.
    """
    edges = checkpoint_to_parquet(
        _canonicalize_edges(edges.withColumn("moved", F.lit(True)))
    )
    while not edges.where("moved").isEmpty():
        parents = LookupTable.build(
            edges.groupBy("node").agg(F.min("root").alias("parent")), ["node"]
        )
        with_upper_parent = parents.attach(
            edges.select("node", "root"), "parent", spread=F.col("root")
        )
        with_upper_parent = with_upper_parent.toDF("upper", "node", "upper_parent")
        with_both_parents = parents.attach(
            with_upper_parent, "parent", how="left", spread=F.col("upper")
        )
        is_parent_edge = F.col("node") == F.col("upper_parent")
        updated_edges = with_both_parents.select(
            F.when(is_parent_edge, F.col("upper"))
            .otherwise(F.col("upper_parent"))
            .alias("node"),
            F.coalesce("parent", "node").alias("root"),
            (~is_parent_edge | F.col("parent").isNotNull()).alias("moved"),
        )
        edges = checkpoint_to_parquet(_canonicalize_edges(updated_edges))
    return edges.drop("moved")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller endpoint, and deduplicate."""
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return (
        edges.where(F.col("node") != F.col("root"))
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
