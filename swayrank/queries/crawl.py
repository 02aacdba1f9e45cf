"""Queries over crawled edge list files, archived as one row per line in ``edge_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from swayrank.analytics.crawl_quality import (
    audit_files,
    find_invalid_lines,
    estimate_sizes,
)
from swayrank.jobs.ingest import convert_dumps, load_edge_files
from swayrank.jobs.rank_files import (
    FileRankingResult,
    compare_edge_files,
    rank_edge_files,
)
from swayrank.jobs.reconcile import reconcile_edge_files
from swayrank.operators import nodes
from swayrank.operators.iteration import StopRule
from swayrank.operators.pagerank import LEAKY, MULTIGRAPH, SIMPLE, RankSettings
from swayrank.plans.workspace import new_scratch_path
from swayrank.sources import edge_files
from swayrank.sources.dataset import Dataset
from swayrank.sources.stored_tables import publish_table


def rank_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten nodes by rank, with edges deduplicated and backlinks added for sinks."""
    return _rank_crawl(spark, data_dir, SIMPLE).top


def multigraph_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all nodes, treating duplicate edges as weights and adding backlinks for sinks."""
    result = _rank_crawl(spark, data_dir, MULTIGRAPH).result
    return result.ranks.withColumn("rounds", lit(result.iterations))


def no_backlink_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all nodes of the unmodified graph, in which sinks leak rank mass."""
    result = _rank_crawl(spark, data_dir, LEAKY).result
    return result.ranks.withColumn("rounds", lit(result.iterations))


def rank_with_arguments(
    spark: SparkSession, data_dir: str, tolerance: float = 10.0, max_iterations: int = 5
) -> DataFrame:
    """Rank all nodes with the given stopping criteria and report whether the run converged."""
    settings = RankSettings(stop=StopRule(tolerance, max_iterations))
    result = _rank_crawl(spark, data_dir, settings).result
    return result.ranks.withColumns(
        {"rounds": lit(result.iterations), "converged": lit(result.converged)}
    )


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rank vector at initialization and after each iteration."""
    return _rank_crawl(spark, data_dir, SIMPLE, debug=True).result.history


def convergence_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input node count and maximum rank delta for each iteration."""
    return _rank_crawl(spark, data_dir, SIMPLE).result.log


def compare_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten nodes with and without backlinks."""
    files = Dataset(spark, data_dir).unpack_crawl()
    return compare_edge_files(
        spark, files, output=new_scratch_path(spark, "comparison")
    )


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes, edges, sinks and backlinks."""
    files = Dataset(spark, data_dir).unpack_crawl()
    return nodes.graph_stats(edge_files.read_edge_list(spark, files, strict=False))


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one edge per valid line of the text files."""
    files = Dataset(spark, data_dir).unpack_crawl()
    return edge_files.read_edge_list(spark, files, strict=False).edges


def parse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse one edge per valid line directly from the ``edge_lines`` table."""
    return edge_files.parse_edges(_load_edge_lines(spark, data_dir), strict=False).edges


def load_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text files into a typed edge table and return it."""
    files = Dataset(spark, data_dir).unpack_crawl()
    return load_edge_files(spark, files, new_scratch_path(spark, "edges")).edges


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lines that would fail a strict load, with their location and reason."""
    return publish_table(
        find_invalid_lines(_load_edge_lines(spark, data_dir)),
        new_scratch_path(spark, "quarantine"),
    )


def edge_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file passes a strict load and how many edges are exclusive to it."""
    return audit_files(_load_edge_lines(spark, data_dir))


def convert_edge_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every parseable line to the format that a strict load accepts."""
    return convert_dumps(
        _load_edge_lines(spark, data_dir), new_scratch_path(spark, "converted")
    ).lines


def approx_graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate node and distinct edge counts, per file and overall."""
    return estimate_sizes(_load_edge_lines(spark, data_dir))


def reconcile_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the crawl with ``follow_edges``: mark edges confirmed, add, remove or unchecked."""
    dataset = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "reconciled")
    return reconcile_edge_files(
        dataset.follow_graph(), dataset.unpack_crawl(), output_path
    )


def _load_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("edge_lines")


def _rank_crawl(
    spark: SparkSession, data_dir: str, settings: RankSettings, debug: bool = False
) -> FileRankingResult:
    files = Dataset(spark, data_dir).unpack_crawl()
    output_path = new_scratch_path(spark, "ranking")
    return rank_edge_files(spark, files, settings, output=output_path, debug=debug)
