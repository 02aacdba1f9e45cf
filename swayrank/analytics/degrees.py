"""Degree statistics: distribution, reciprocity and heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    when,
)

from swayrank.graph import Graph
from swayrank.operators.edges import drop_self_loops
from swayrank.operators.nodes import node_degrees


def compute_degree_distribution(graph: Graph) -> DataFrame:
    """Count nodes per 'in' and 'out' degree, with the share of nodes of at least that degree."""
    counts = (
        node_degrees(graph)
        .selectExpr(
            "stack(2, 'in', n_followers, 'out', n_following) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("n_nodes"))
    )
    # Distinct degrees sum to at most the edge count, so a window has about sqrt(2 * edges) rows.
    window = Window.partitionBy("direction")
    n_at_least = F.sum("n_nodes").over(window.orderBy(desc("degree")))
    return counts.withColumn(
        "share_at_least", n_at_least / F.sum("n_nodes").over(window)
    )


def count_mutual_follows(graph: Graph) -> DataFrame:
    """Compute follow count, mutual count and reciprocity for each node that follows another."""
    is_low_to_high = col("src") < col("dst")
    pairs = (
        drop_self_loops(graph)
        .edges.groupBy(
            least("src", "dst").alias("low"), greatest("src", "dst").alias("high")
        )
        .agg(
            bool_or(is_low_to_high).alias("up"), bool_or(~is_low_to_high).alias("down")
        )
    )
    return (
        pairs.selectExpr(
            "stack(2, low, up, down, high, down, up) AS (node, follows, mutual)"
        )
        .where("follows")
        .groupBy("node")
        .agg(count("*").alias("n_following"), count_if("mutual").alias("n_mutual"))
        .withColumn("reciprocity", col("n_mutual") / col("n_following"))
    )


def find_heavy_hitters(graph: Graph, min_share: float = 0.002) -> DataFrame:
    """Find nodes that account for at least ``min_share`` of edge rows on the 'src' or 'dst' side.

    A frequent-items summary yields at most ``2 / min_share`` candidates per side, and a second scan
    counts only those. No edges are shuffled.
    """
    summary = graph.edges.freqItems(["src", "dst"], support=min_share / 2).first()
    candidates = {node for side in summary for node in side}
    counts = (
        graph.ends()
        .groupBy(
            when(col("sends"), "src").otherwise("dst").alias("side"),
            when(col("node").isin(candidates), col("node")).alias("node"),
        )
        .agg(count("*").alias("n_edges"))
        .withColumn("total", F.sum("n_edges").over(Window.partitionBy("side")))
    )
    is_heavy = col("node").isNotNull() & (
        col("n_edges") >= floor(min_share * col("total"))
    )
    return counts.where(is_heavy).drop("total")
