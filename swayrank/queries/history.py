"""Batch queries over the change log in ``follow_events``."""

from pyspark.sql import DataFrame, SparkSession

from swayrank.jobs.edge_store import EdgeStore
from swayrank.operators import changes, temporal
from swayrank.plans.workspace import new_scratch_path
from swayrank.sources.dataset import Dataset
from swayrank.sources.stored_tables import publish_table


def merge_follow_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the edge table in monthly batches and return the table."""
    data = Dataset(spark, data_dir)
    store = EdgeStore(spark, new_scratch_path(spark, "edges"))
    store.seed(data.follow_graph())
    store.merge_by_month(_load_changes(data))
    return store.edges()


def follow_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the validity periods of each edge (SCD Type 2 history)."""
    data = Dataset(spark, data_dir)
    periods = changes.build_follow_periods(data.follow_graph(), _load_changes(data))
    return publish_table(periods, new_scratch_path(spark, "periods"))


def recency_weighted_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank with time-decayed edge weights, so recent follows count more."""
    return temporal.recency_weighted_ranks(_load_changes(Dataset(spark, data_dir)))


def monthly_top_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten nodes in each month-end snapshot of the graph."""
    data = Dataset(spark, data_dir)
    return temporal.monthly_top_ranks(data.follow_graph(), _load_changes(data))


def _load_changes(data: Dataset) -> DataFrame:
    return changes.extract_edge_changes(data.table("follow_events"))
