"""Publish rankings and graphs for downstream systems. Each run fully replaces the previous one."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from swayrank.graph import Graph
from swayrank.operators.edges import add_backlinks, distinct_edges
from swayrank.operators.leaderboards import sorted_ranks
from swayrank.operators.nodes import node_indexes
from swayrank.operators.pagerank import SIMPLE, RankResult, RankSettings, pagerank
from swayrank.operators.steps import transition_edges
from swayrank.plans.workspace import materialize
from swayrank.sources.records import (
    EDGE_SCHEMA,
    RANK_SCHEMA,
    read_records,
    write_edges,
    write_ranks,
    write_records,
)
from swayrank.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

RANK_FORMATS = ("parquet", "text")
DUMP_SCHEMAS = {
    "network": EDGE_SCHEMA,
    "backlinks": EDGE_SCHEMA,
    "augmented": EDGE_SCHEMA,
    "transitions": f"{EDGE_SCHEMA}, weight double",
}


def publish_ranks(
    table: DataFrame,
    output: str,
    settings: RankSettings = SIMPLE,
    *,
    src: str = "src",
    dst: str = "dst",
    strict: bool = False,
) -> RankResult:
    """Run PageRank on the edges in two integer columns and publish the ranks as Parquet and text.

    Rows with a null endpoint fail the job if ``strict``. Otherwise they are skipped, and their
    count is logged and recorded in the published version's metadata.
    """
    graph, n_incomplete = Graph.stored_from_table(table, src, dst, strict=strict)
    logger.info("%d rows have a null %s or %s", n_incomplete, src, dst)
    result = pagerank(graph, settings)
    with VersionedFolder(graph.spark, output).commit(
        n_incomplete_rows=n_incomplete, steps=result.steps, converged=result.converged
    ) as folder:
        for file_format in RANK_FORMATS:
            write_ranks(result.ranks, f"{folder}/{file_format}", file_format)
    return result


def read_published_ranks(
    spark: SparkSession, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the ranks written by the latest :func:`publish_ranks` run."""
    folder = VersionedFolder(spark, output).current().folder
    return read_records(spark, f"{folder}/{file_format}", RANK_SCHEMA, file_format)


def publish_leaderboard(ranks: DataFrame, output: str) -> DataFrame:
    """Write all ``node rank`` lines by descending rank in file name order; return the positions."""
    leaderboard = sorted_ranks(ranks)
    with VersionedFolder(ranks.sparkSession, output).commit() as folder:
        write_ranks(leaderboard.orderBy(desc("rank"), "node"), folder)
    return leaderboard


def export_graph(graph: Graph, output: str) -> None:
    """Export the graph at each preprocessing stage as text, with one folder per stage."""
    augmented = add_backlinks(distinct_edges(graph)).materialized()
    dumps = {
        "network": augmented.edges.where("NOT is_backlink"),
        "backlinks": augmented.edges.where("is_backlink"),
        "augmented": augmented.edges,
        "transitions": transition_edges(augmented).edges.drop("out_degree"),
    }
    with VersionedFolder(graph.spark, output).commit() as folder:
        for name, edges in dumps.items():
            write_edges(graph.with_edges(edges.drop("is_backlink")), f"{folder}/{name}")


def read_graph_export(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the dumps from the latest :func:`export_graph` run, keyed by name."""
    folder = VersionedFolder(spark, output).current().folder
    return {
        name: read_records(spark, f"{folder}/{name}", schema)
        for name, schema in DUMP_SCHEMAS.items()
    }


def export_dense_ids(graph: Graph, output: str) -> DataFrame:
    """Assign dense 0-based node indexes and return the distinct edges with their endpoint indexes.

    Writes the reindexed ``edges`` as text to ``output``, plus a ``nodes`` table for reverse lookup.
    """
    with VersionedFolder(graph.spark, output).commit() as folder:
        node_indexes(graph).write.parquet(f"{folder}/nodes")
        id_mapping = graph.spark.read.schema("node long, index long").parquet(
            f"{folder}/nodes"
        )
        indexed_edges = distinct_edges(graph).attach_to_both_ends(id_mapping).edges
        dense_id_edges = materialize(
            indexed_edges.select("src", "dst", "src_index", "dst_index")
        )
        write_records(
            dense_id_edges.select("src_index", "dst_index"), f"{folder}/edges"
        )
    return dense_id_edges
