"""Triangle counts and local clustering coefficients, ignoring edge direction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    try_divide,
)

from swayrank.graph import Graph
from swayrank.operators.edges import neighbour_pairs
from swayrank.plans.skew import lookup_join, profile_keys
from swayrank.plans.workspace import materialize


def count_triangles(graph: Graph) -> DataFrame:
    """Compute each node's neighbour count, triangle count and local clustering coefficient.

    Each edge is oriented from its lower-degree to its higher-degree endpoint. This bounds adjacency
    lists by sqrt(2 * edges), leaves those of hubs nearly empty, and finds each triangle once.
    """
    pairs = neighbour_pairs(graph).materialized()
    degrees = materialize(
        pairs.ends().groupBy("node").agg(count("*").alias("n_neighbours"))
    )
    with_degrees = pairs.attach_to_both_ends(degrees.toDF("node", "size"))
    adjacency = materialize(
        with_degrees.edges.selectExpr(
            "if(src_size <= dst_size, src, dst) AS node",
            "if(src_size <= dst_size, dst, src) AS higher",
        )
        .groupBy("node")
        .agg(collect_list("higher").alias("higher"))
    )

    edges = adjacency.selectExpr(
        "node AS src", "explode(higher) AS dst", "higher AS src_higher"
    )
    hubs = profile_keys(edges, ["dst"], salt_all=True)
    triangles = lookup_join(
        edges, adjacency.toDF("dst", "higher"), ["dst"], profile=hubs
    ).select(
        "src", "dst", explode(array_intersect("src_higher", "higher")).alias("apex")
    )
    counts = (
        triangles.selectExpr("stack(3, src, dst, apex) AS (node)")
        .groupBy("node")
        .agg(count("*").alias("n_triangles"))
    )
    n_neighbours = col("n_neighbours").cast("double")
    clustering = try_divide(2 * col("n_triangles"), n_neighbours * (n_neighbours - 1))
    return (
        degrees.join(counts, "node", "left")
        .withColumn("clustering", clustering)
        .fillna(0)
    )
