"""Queries for the individual steps of a PageRank iteration.

Unless stated otherwise they use the distinct edges of ``follow_edges`` with backlinks, and the
latest run of ``past_scores`` as the rank vector.
"""

from pyspark.sql import DataFrame, SparkSession

from swayrank.analytics.diagnostics import find_top_contributors
from swayrank.analytics.runs import get_latest_ranks
from swayrank.graph import Graph
from swayrank.operators import steps
from swayrank.operators.edges import dedup_edges, distinct_edges
from swayrank.sources.dataset import Dataset


def transfer_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source node's per-edge transition weight (1 / out-degree)."""
    return steps.transfer_weights(_graph(spark, data_dir), backlinks=True).select(
        "node", "weight"
    )


def transition_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct multigraph edges and backlinks with their transition weight per copy."""
    graph = dedup_edges(Dataset(spark, data_dir).follow_graph())
    return steps.transition_edges(graph, backlinks=True).edges


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial rank vector for a cold start."""
    return steps.initial_ranks(Dataset(spark, data_dir).follow_graph(), backlinks=True)


def contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank contribution of each edge."""
    return steps.contributions(
        _graph(spark, data_dir), _load_ranks(spark, data_dir), backlinks=True
    )


def incoming_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the incoming rank contributions for each node."""
    return steps.incoming_mass(contributions(spark, data_dir))


def apply_damping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the damped ranks after the first iteration from a cold start."""
    graph = _graph(spark, data_dir)
    start_ranks = steps.initial_ranks(graph, backlinks=True)
    rank_mass = steps.incoming_mass(
        steps.contributions(graph, start_ranks, backlinks=True)
    )
    return steps.apply_damping(rank_mass).select("node", "rank")


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one PageRank iteration to the stored rank vector."""
    return steps.rank_step(
        _graph(spark, data_dir), _load_ranks(spark, data_dir), backlinks=True
    )


def rank_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's absolute score change between the two latest runs."""
    deltas = steps.rank_deltas(
        _load_ranks(spark, data_dir), _load_ranks(spark, data_dir, runs_back=1)
    )
    return deltas.withColumnsRenamed({"old_rank": "old_score", "new_rank": "new_score"})


def max_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum absolute score change between the two latest runs."""
    return steps.max_delta(rank_deltas(spark, data_dir))


def top_rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three source nodes that contribute the most rank to each node."""
    return find_top_contributors(
        _graph(spark, data_dir), _load_ranks(spark, data_dir), backlinks=True
    )


def _graph(spark: SparkSession, data_dir: str) -> Graph:
    return distinct_edges(Dataset(spark, data_dir).follow_graph())


def _load_ranks(spark: SparkSession, data_dir: str, runs_back: int = 0) -> DataFrame:
    return get_latest_ranks(Dataset(spark, data_dir).table("past_scores"), runs_back)
