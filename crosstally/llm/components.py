"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.workspace import CheckpointFn


def connected_components(pairs_df: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Map each non-root ``node`` in the ``left_id``/``right_id`` edges to ``root``, its component's smallest id.

    Each iteration sets every node's parent to its smallest neighbour. The edge to that parent is shortcut to the
    grandparent, and other edges are rewired to their endpoints' parents (Liu and Tarjan 2019). Path lengths shrink
    geometrically, and the edge count never grows. High-degree nodes are only aggregated or joined to a materialized
    table, so Spark can split the skewed work.
    """

    def orient_edge(src: str, dst: str) -> list:
        return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]

    edges_df = pairs_df.select(*orient_edge("left_id", "right_id")).filter(
        "node != root"
    )
    while True:
        parents_df = checkpoint(edges_df.groupBy("node").agg(F.min("root")))
        joined_df = edges_df.join(parents_df.toDF("node", "ours"), "node").join(
            parents_df.toDF("root", "theirs"), "root", "left"
        )
        rewired_df = joined_df.select(
            F.when(F.col("ours") == F.col("root"), F.col("node"))
            .otherwise(F.col("ours"))
            .alias("one"),
            F.coalesce("theirs", "root").alias("other"),
            F.expr("ours != root OR theirs IS NOT NULL").alias("moved"),
        )
        grouped_edges = rewired_df.filter("one != other").groupBy(
            *orient_edge("one", "other")
        )
        edges_df = checkpoint(grouped_edges.agg(F.bool_or("moved").alias("moved")))
        if edges_df.filter("moved").isEmpty():
            return edges_df.drop("moved")
