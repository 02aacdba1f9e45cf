"""Queries that rank the graph in ``follow_edges``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swayrank.analytics import diagnostics
from swayrank.analytics.runs import get_latest_ranks
from swayrank.jobs import publish
from swayrank.jobs.resumable import ResumableRanking
from swayrank.operators import areas, comparisons, seeded, textbook
from swayrank.operators.edges import reverse_edges
from swayrank.operators.iteration import StopRule
from swayrank.operators.pagerank import LEAKY, MULTIGRAPH, RankSettings, pagerank
from swayrank.plans.workspace import new_scratch_path
from swayrank.sources.dataset import Dataset


def simple_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on deduplicated edges, with backlinks added for sinks."""
    return pagerank(Dataset(spark, data_dir).follow_graph()).ranks


def repeat_weighted_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank weighted by edge multiplicity, with backlinks added for sinks."""
    return pagerank(Dataset(spark, data_dir).follow_graph(), MULTIGRAPH).ranks


def leaky_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank weighted by edge multiplicity, allowing rank to leak at sinks."""
    return pagerank(Dataset(spark, data_dir).follow_graph(), LEAKY).ranks


def early_stopped_ranks(
    spark: SparkSession, data_dir: str, tolerance: float = 10.0, max_iterations: int = 5
) -> DataFrame:
    """Compute PageRank with the given convergence tolerance and iteration limit."""
    settings = RankSettings(stop=StopRule(tolerance, max_iterations))
    return pagerank(Dataset(spark, data_dir).follow_graph(), settings).ranks


def publish_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and publish the ranks, then read back the text output."""
    output_dir = new_scratch_path(spark, "published")
    publish.publish_ranks(Dataset(spark, data_dir).table("follow_edges"), output_dir)
    return publish.read_published_ranks(spark, output_dir, "text")


def resume_ranking(
    spark: SparkSession, data_dir: str, pause_after: int = 10
) -> DataFrame:
    """Compute PageRank in two runs, resuming the second from the first run's checkpoint."""
    graph = Dataset(spark, data_dir).follow_graph()
    checkpoint_dir = new_scratch_path(spark, "progress")
    paused = ResumableRanking(graph, checkpoint_dir).run(pause_after)
    finished = ResumableRanking(graph, checkpoint_dir).run()
    return finished.ranks.withColumns(
        {
            "rounds": lit(finished.iterations),
            "resumed_rounds": lit(finished.iterations - paused.iterations),
        }
    )


def reversed_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the reversed graph, which favours nodes with high outgoing reach."""
    result = pagerank(reverse_edges(Dataset(spark, data_dir).follow_graph()))
    return result.ranks.withColumn("rounds", lit(result.iterations))


def warm_start_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank using the latest stored scores as the initial ranks."""
    data = Dataset(spark, data_dir)
    initial_ranks = get_latest_ranks(data.table("past_scores"))
    result = pagerank(data.follow_graph(), start=initial_ranks)
    return (
        result.ranks.join(
            initial_ranks.withColumnRenamed("rank", "start_rank"), "node", "left"
        )
        .fillna(1.0, ["start_rank"])
        .select("node", "start_rank", "rank", lit(result.iterations).alias("rounds"))
    )


def reset_sweep(
    spark: SparkSession, data_dir: str, reset_percents: Sequence[int] = (5, 15, 30, 50)
) -> DataFrame:
    """Return the top ten nodes and the iteration count for each reset probability."""
    top_ranks = comparisons.reset_sweep(
        Dataset(spark, data_dir).follow_graph(), reset_percents
    )
    return top_ranks.withColumnRenamed("iterations", "rounds")


def profile_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how duplicate edges and backlinks affect each node's rank."""
    return comparisons.compare_profiles(Dataset(spark, data_dir).follow_graph())


def vanished_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes missing from the ranking and the iteration in which each was dropped."""
    dropped_nodes = diagnostics.find_dropped_nodes(
        Dataset(spark, data_dir).follow_graph()
    )
    return dropped_nodes.withColumnRenamed("lost_in", "lost_in_round")


def rank_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank mass lost to sinks in each iteration when backlinks are disabled."""
    return diagnostics.compute_rank_leakage(Dataset(spark, data_dir).follow_graph())


def normalized_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard PageRank, where ranks are probabilities that sum to 1."""
    return textbook.normalized_ranks(Dataset(spark, data_dir).follow_graph())


def approx_converged_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each node's converged rank to within 1%."""
    return textbook.converged_ranks(Dataset(spark, data_dir).follow_graph())


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each node."""
    return textbook.hubs_and_authorities(Dataset(spark, data_dir).follow_graph())


def personalized_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank with each curated list as a seed set."""
    data = Dataset(spark, data_dir)
    return seeded.personalized_ranks(data.follow_graph(), data.table("curated_lists"))


def trusted_rank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of each node's rank that come from the 'trusted' list and known spam."""
    data = Dataset(spark, data_dir)
    trusted_seeds = data.table("curated_lists").where(col("list_name") == "trusted")
    spam_seeds = data.table("spam_reviews").where("is_spam")
    return seeded.trusted_rank_share(data.follow_graph(), trusted_seeds, spam_seeds)


def ranks_within_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's rank within the subgraph of its home area."""
    data = Dataset(spark, data_dir)
    ranks = areas.rank_within_areas(
        data.follow_graph(), areas.get_home_areas(data.table("accounts"))
    )
    return ranks.withColumnRenamed("iterations", "rounds")


def area_rank_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edge counts and the flow of stored rank by source and destination home area."""
    data = Dataset(spark, data_dir)
    ranks = get_latest_ranks(data.table("past_scores"))
    home_areas = areas.get_home_areas(data.table("accounts"))
    return areas.area_rank_flow(data.follow_graph(), ranks, home_areas)
