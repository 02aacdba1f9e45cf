"""Run PageRank on a folder of edge list files and report the top-ranked nodes."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from swayrank.graph import Graph
from swayrank.operators.comparisons import compare_backlinks
from swayrank.operators.leaderboards import top_k
from swayrank.operators.nodes import graph_stats
from swayrank.operators.pagerank import (
    MULTIGRAPH,
    SIMPLE,
    RankResult,
    RankSettings,
    pagerank,
)
from swayrank.plans.settings import choose_partition_count
from swayrank.sources.edge_files import parse_lines, read_lines
from swayrank.sources.records import write_ranks, write_records
from swayrank.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileRankingResult:
    """The ``counts`` of the loaded graph, the full PageRank ``result`` and its ``top`` rows."""

    counts: dict[str, int]
    result: RankResult
    top: DataFrame

    def best(self) -> list[tuple[int, float]]:
        """Collect the top (node, rank) pairs in descending rank order."""
        return [(row.node, row.rank) for row in self.top.orderBy("position").collect()]


def load_graph(
    spark: SparkSession, path: str, *, strict: bool
) -> tuple[Graph, dict[str, int]]:
    """Load a graph in one scan and count its nodes, edges, sinks, backlinks and invalid lines."""
    parsed = parse_lines(read_lines(spark, path), strict=strict)
    graph, n_bad_lines = Graph.stored_from_table(parsed, strict=False)
    counts = {**graph_stats(graph).first().asDict(), "n_bad_lines": n_bad_lines}
    logger.info("loaded %s: %s", path, counts)
    return graph, counts


def rank_edge_files(
    spark: SparkSession,
    path: str,
    settings: RankSettings = SIMPLE,
    *,
    output: str | None = None,
    k: int = 10,
    strict: bool = False,
    debug: bool = False,
) -> FileRankingResult:
    """Run PageRank on edge list files, logging graph counts and each iteration's delta.

    Args:
        output: Versioned output folder. The top ``k`` ``node rank`` lines are written to ``top``.
        strict: Fail on an invalid line instead of counting and skipping it.
        debug: Keep every iteration's ranks and write them to ``history`` in descending order.
    """
    graph, counts = load_graph(spark, path, strict=strict)
    result = pagerank(graph, settings, keep_history=debug)
    top_nodes = top_k(result.ranks, k)
    if output is not None:
        metadata = {
            "counts": counts,
            "steps": result.steps,
            "converged": result.converged,
        }
        with VersionedFolder(spark, output).commit(**metadata) as folder:
            write_ranks(top_nodes.sortWithinPartitions("position"), f"{folder}/top")
            if debug:
                write_records(
                    _sort_rank_history(result),
                    f"{folder}/history",
                    folder_per="iteration",
                )
    return FileRankingResult(counts, result, top_nodes)


def compare_edge_files(
    spark: SparkSession,
    path: str,
    settings: RankSettings = MULTIGRAPH,
    *,
    output: str | None = None,
    k: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Return the top ``k`` with and without backlinks; write one file per variant to ``output``."""
    graph, counts = load_graph(spark, path, strict=strict)
    top_nodes = compare_backlinks(graph, settings, k)
    if output is not None:
        sorted_nodes = top_nodes.repartition("variant").sortWithinPartitions(
            "variant", "position"
        )
        with VersionedFolder(spark, output).commit(counts=counts) as folder:
            write_records(sorted_nodes.drop("position"), folder, folder_per="variant")
    return top_nodes


def _sort_rank_history(result: RankResult) -> DataFrame:
    """Sort each iteration by descending rank, with enough range partitions to avoid spilling.

    Partitions are rank ranges that span all iterations. Most of a node's rows are therefore
    shuffled together, so its repeated id compresses well.
    """
    node_counts = [step.n_input_nodes for step in result.steps]
    n_partitions = choose_partition_count(
        result.ranks.sparkSession, sum(node_counts) + node_counts[-1]
    )
    sort_keys = [desc("rank"), "node"]
    partitioned = result.history.repartitionByRange(n_partitions, *sort_keys)
    return partitioned.sortWithinPartitions("iteration", *sort_keys)
