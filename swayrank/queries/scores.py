"""Queries over the stored ranking runs in ``past_scores``."""

from pyspark.sql import DataFrame, SparkSession

from swayrank.analytics import runs
from swayrank.jobs.publish import publish_leaderboard
from swayrank.jobs.score_table import ScoreTable
from swayrank.operators import leaderboards
from swayrank.plans.workspace import new_scratch_path
from swayrank.sources import records
from swayrank.sources.dataset import Dataset


def sorted_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the full leaderboard of the latest run."""
    ranks = runs.get_latest_ranks(_scores(spark, data_dir))
    leaderboard = publish_leaderboard(ranks, new_scratch_path(spark, "leaderboard"))
    return leaderboard.withColumnRenamed("rank", "score")


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` nodes of the latest run."""
    return leaderboards.top_k(runs.get_latest_ranks(_scores(spark, data_dir)), k)


def write_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest ranks as ``node rank`` text lines and read them back."""
    output_dir = new_scratch_path(spark, "ranks")
    records.write_ranks(runs.get_latest_ranks(_scores(spark, data_dir)), output_dir)
    return records.read_records(spark, output_dir, records.RANK_SCHEMA)


def top_ranks_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten nodes of each run, joined with their account details."""
    data = Dataset(spark, data_dir)
    return runs.get_top_nodes_per_run(data.table("past_scores"), data.table("accounts"))


def topic_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts for each topic in the latest run."""
    data = Dataset(spark, data_dir)
    ranks = runs.get_latest_ranks(data.table("past_scores"))
    return runs.get_top_accounts_per_topic(
        ranks, data.table("accounts")
    ).withColumnRenamed("rank", "score")


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes with the largest position gains and losses between consecutive runs."""
    return runs.find_top_rank_movers(_scores(spark, data_dir))


def rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stability metrics that compare each run with the previous run."""
    return runs.compute_rank_stability(_scores(spark, data_dir))


def rank_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's score concentration (Gini coefficient and top 1% share)."""
    return runs.compute_rank_concentration(_scores(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score quantiles that define each run's influence tiers."""
    return runs.estimate_score_quantiles(_scores(spark, data_dir))


def upsert_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs into the serving table and return its contents."""
    table = ScoreTable(spark, new_scratch_path(spark, "scores"))
    table.merge_runs(_scores(spark, data_dir))
    return table.read()


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("past_scores")
