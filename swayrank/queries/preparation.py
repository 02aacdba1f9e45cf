"""Queries that clean, describe, repair and export the graph in ``follow_edges``."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from swayrank.graph import Graph
from swayrank.jobs.publish import export_dense_ids, export_graph, read_graph_export
from swayrank.operators import edges, nodes
from swayrank.plans.workspace import new_scratch_path
from swayrank.sources import records
from swayrank.sources.dataset import Dataset


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the source and destination of every edge."""
    return edges.reverse_edges(_graph(spark, data_dir)).edges


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop edges whose source and destination are the same node."""
    return edges.drop_self_loops(_graph(spark, data_dir)).edges


def dedup_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate edges on ``(src, dst)`` and count the occurrences of each."""
    return edges.dedup_edges(_graph(spark, data_dir)).edges


def src_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes with at least one outgoing edge."""
    return nodes.src_nodes(_graph(spark, data_dir))


def dst_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes with at least one incoming edge."""
    return nodes.dst_nodes(_graph(spark, data_dir))


def all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct nodes that appear as a source or destination."""
    return nodes.all_nodes(_graph(spark, data_dir))


def one_sided_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes with only outgoing or only incoming edges."""
    return nodes.one_sided_nodes(_graph(spark, data_dir))


def sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes with incoming edges but no outgoing edges."""
    return nodes.sinks(_graph(spark, data_dir))


def sink_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sink with the number of backlinks it needs."""
    return nodes.sink_backlink_counts(_graph(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree of each source node, including duplicate edges."""
    return nodes.out_degrees(_graph(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's degrees and role (``source``, ``sink`` or ``both``)."""
    return nodes.node_degrees(_graph(spark, data_dir))


def backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reverse of each distinct edge into a sink."""
    return edges.backlinks(edges.distinct_edges(_graph(spark, data_dir))).edges


def add_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges plus the backlinks from sinks, including duplicates."""
    return edges.add_backlinks(_graph(spark, data_dir)).edges


def write_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edges as ``src dst`` text lines and read them back."""
    output_dir = new_scratch_path(spark, "edges")
    records.write_edges(_graph(spark, data_dir), output_dir)
    return records.read_records(spark, output_dir, records.EDGE_SCHEMA)


def export_graph_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each graph preparation stage as text, then read back and union the exports."""
    output_dir = new_scratch_path(spark, "export")
    export_graph(_graph(spark, data_dir), output_dir)
    export_dfs = (
        df.select(lit(name).alias("dump"), "*")
        for name, df in read_graph_export(spark, output_dir).items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), export_dfs)


def dense_node_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct edges with node IDs mapped to contiguous zero-based indices."""
    return export_dense_ids(_graph(spark, data_dir), new_scratch_path(spark, "dense"))


def _graph(spark: SparkSession, data_dir: str) -> Graph:
    return Dataset(spark, data_dir).follow_graph()
