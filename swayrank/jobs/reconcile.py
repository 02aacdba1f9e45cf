"""Reconcile crawled edges with the stored graph before the next ranking run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col

from swayrank.graph import Graph
from swayrank.plans.workspace import materialize
from swayrank.sources.edge_files import read_edge_list
from swayrank.sources.records import write_edges
from swayrank.sources.versions import VersionedFolder


def reconcile_edge_files(
    stored: Graph, path: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Compare edge list files with a graph using :func:`reconcile` and write the changes.

    Changes are written as ``src dst`` lines to ``add`` and ``remove`` in the versioned folder
    ``output``. Malformed input lines fail the job if ``strict`` and are skipped otherwise.
    """
    diff_df = materialize(
        reconcile(read_edge_list(stored.spark, path, strict=strict), stored)
    )
    with VersionedFolder(stored.spark, output).commit(source=path) as folder:
        for status in ("add", "remove"):
            changes = diff_df.where(col("status") == status).drop("status")
            write_edges(Graph(changes), f"{folder}/{status}")
    return diff_df


def reconcile(crawled: Graph, stored: Graph) -> DataFrame:
    """Return the ``status`` of every distinct edge in either graph.

    Edges in both graphs are 'confirmed' and crawl-only edges are 'add'. A crawl may be partial, so
    a stored-only edge is 'remove' if the crawl has any edge from its source node, and 'unchecked'
    otherwise.
    """
    tagged_edges = crawled.edges.selectExpr("src", "dst", "true AS by_crawl").union(
        stored.edges.selectExpr("src", "dst", "false")
    )
    pairs = materialize(
        tagged_edges.groupBy("src", "dst").agg(
            bool_or("by_crawl").alias("is_crawled"),
            bool_and("by_crawl").alias("is_new"),
        )
    )
    visited = (
        pairs.where("is_crawled")
        .selectExpr("src AS node", "true AS is_visited")
        .distinct()
    )
    stored_only = (
        Graph(pairs.where("NOT is_crawled")).attach(visited, "src", "left").edges
    )
    return (
        pairs.where("is_crawled")
        .selectExpr("src", "dst", "if(is_new, 'add', 'confirmed') AS status")
        .union(
            stored_only.selectExpr(
                "src", "dst", "if(is_visited, 'remove', 'unchecked')"
            )
        )
    )
