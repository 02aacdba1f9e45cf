"""Queries that replay a stored table through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from swayrank.operators.iteration import NoCommonNodes
from swayrank.plans.workspace import new_scratch_path
from swayrank.sources.dataset import Dataset
from swayrank.sources.replay import replay_events, replay_lines
from swayrank.streaming.edge_files import EdgeFileIngest
from swayrank.streaming.live_graph import LiveDegrees, RankRefresh
from swayrank.streaming.monitors import (
    FollowBacks,
    FollowBursts,
    HourlyChanges,
    TrendingAccounts,
)


def stream_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawl files and return each distinct edge with its line and file counts."""
    lines = replay_lines(Dataset(spark, data_dir).table("edge_lines"))
    return (
        EdgeFileIngest(spark, new_scratch_path(spark, "ingest"))
        .catch_up(lines)
        .edges.read()
    )


def stream_live_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's degrees and sink status after processing all events."""
    job = LiveDegrees(spark, new_scratch_path(spark, "degrees"))
    job.seed(Dataset(spark, data_dir).follow_graph())
    return job.catch_up(_events(spark, data_dir)).degrees()


def stream_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks published after the last micro-batch, or raise if no edges remain."""
    job = RankRefresh(spark, new_scratch_path(spark, "refresh"))
    job.seed(Dataset(spark, data_dir).follow_graph())
    job.catch_up(_events(spark, data_dir, batches=2))
    if job.ranks().isEmpty():
        raise NoCommonNodes("the final graph has no edge, so no node is ranked")
    return job.ranks()


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count follows, unfollows and late events per hour."""
    job = HourlyChanges(spark, new_scratch_path(spark, "hourly"))
    return job.catch_up(_events(spark, data_dir)).counts.read()


def stream_trending_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by new followers in each 24-hour sliding window."""
    job = TrendingAccounts(spark, new_scratch_path(spark, "trending"))
    return job.catch_up(_events(spark, data_dir)).leaders.read()


def stream_follow_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session windows in which an account made at least ten follows."""
    job = FollowBursts(spark, new_scratch_path(spark, "bursts"))
    return job.catch_up(_events(spark, data_dir)).bursts.read()


def stream_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follows that were reciprocated within a week."""
    job = FollowBacks(spark, new_scratch_path(spark, "follow-backs"))
    return job.catch_up(_events(spark, data_dir)).matches.read()


def _events(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    return replay_events(Dataset(spark, data_dir).table("follow_events"), batches)
