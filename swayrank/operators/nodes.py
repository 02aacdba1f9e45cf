"""Node sets, degrees and summary statistics of a graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from swayrank.graph import Graph
from swayrank.operators.edges import dedup_edges
from swayrank.plans.ordering import OrderedGroups
from swayrank.plans.sieve import sieved
from swayrank.plans.skew import lookup_join
from swayrank.plans.workspace import materialize


def src_nodes(graph: Graph) -> DataFrame:
    """Return the nodes with an outgoing edge."""
    return graph.edges.select(col("src").alias("node")).distinct()


def dst_nodes(graph: Graph) -> DataFrame:
    """Return the nodes with an incoming edge."""
    return graph.edges.select(col("dst").alias("node")).distinct()


def all_nodes(graph: Graph, among: DataFrame | None = None) -> DataFrame:
    """Return the distinct edge endpoints, optionally limited to ``node`` values in ``among``."""
    endpoints = graph.ends().select("node")
    if among is None:
        return endpoints.distinct()
    filter_keys = among.select(col("node").cast("long"))
    return (
        sieved(endpoints, filter_keys, "node")
        .distinct()
        .join(filter_keys, "node", "semi")
    )


def one_sided_nodes(graph: Graph) -> DataFrame:
    """Return the nodes with only outgoing or only incoming edges."""
    return (
        _get_direction_flags(graph)
        .where(col("sends") != col("receives"))
        .select("node")
    )


def sinks(graph: Graph) -> DataFrame:
    """Return the nodes with no outgoing edges. A node with a self-loop is not a sink."""
    return _get_direction_flags(graph).where(~col("sends")).select("node")


def node_indexes(graph: Graph) -> DataFrame:
    """Assign each node a contiguous 0-based ``index`` in ID order."""
    ordered = OrderedGroups.of_few(all_nodes(graph), [], ["node"])
    return ordered.count_before("index").rows.select("node", "index")


def out_degrees(graph: Graph) -> DataFrame:
    """Return the ``out_degree`` of each source node, counting parallel edges and self-loops."""
    by_src = graph.edges.groupBy(col("src").alias("node"))
    return by_src.agg(F.sum(graph.copies).alias("out_degree"))


def find_structural_equivalents(graph: Graph) -> DataFrame:
    """Map each source node to the smallest node ID with the same successor set (``twin``).

    ``size`` is the size of that set. Edges must be distinct. Sets are compared by a 128-bit hash.
    """
    hashes = (
        bit_xor(xxhash64(lit(name), "dst")).alias(name) for name in ("high", "low")
    )
    by_src = graph.edges.groupBy(col("src").alias("node"))
    signatures = materialize(by_src.agg(*hashes, count("*").alias("size")))
    canonical = signatures.groupBy("high", "low").agg(F.min("node").alias("twin"))
    return materialize(
        lookup_join(signatures, canonical, ["high", "low"]).select(
            "node", "size", "twin"
        )
    )


def node_degrees(graph: Graph) -> DataFrame:
    """Return each node's in- and out-degree, distinct neighbour counts and ``role``."""
    is_outgoing = col("sends")
    degrees = (
        dedup_edges(graph)
        .ends()
        .groupBy("node")
        .agg(
            _sum_or_zero(when(is_outgoing, col("copies"))).alias("out_degree"),
            _sum_or_zero(when(~is_outgoing, col("copies"))).alias("in_degree"),
            count_if(is_outgoing).alias("n_following"),
            count_if(~is_outgoing).alias("n_followers"),
        )
    )
    role = when(col("in_degree") == 0, "source").when(col("out_degree") == 0, "sink")
    return degrees.withColumn("role", role.otherwise("both"))


def sink_backlink_counts(graph: Graph) -> DataFrame:
    """Count the distinct incoming edges of each sink as ``n_backlinks``."""
    sink_degrees = node_degrees(graph).where(col("n_following") == 0)
    return sink_degrees.select("node", col("n_followers").alias("n_backlinks"))


def graph_stats(graph: Graph) -> DataFrame:
    """Return one row of node, edge, sink and backlink counts, with and without duplicates."""
    is_sink = col("out_degree") == 0
    return node_degrees(graph).agg(
        count("*").alias("n_nodes"),
        _sum_or_zero(col("out_degree")).alias("n_edges"),
        _sum_or_zero(col("n_following")).alias("n_distinct_edges"),
        count_if(is_sink).alias("n_sinks"),
        _sum_or_zero(when(is_sink, col("n_followers"))).alias("n_backlinks"),
        _sum_or_zero(when(is_sink, col("in_degree"))).alias("n_backlinks_with_repeats"),
    )


def _get_direction_flags(graph: Graph) -> DataFrame:
    is_src = col("sends")
    by_node = graph.ends().groupBy("node")
    return by_node.agg(
        bool_or(is_src).alias("sends"), bool_or(~is_src).alias("receives")
    )


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
